low > open OR low > close OR high < open OR high < close OR volume < 0
