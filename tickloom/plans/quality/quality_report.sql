SELECT * FROM {{symbol_quality}}
