"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from tickloom.functions.sql import exprs, aliased_columns
from tickloom.operators.ranking import top_n_per_key
from tickloom.operators.reuse import broadcast_if_small, materialize, stored

# Lower than the broadcast threshold used elsewhere, because executors share memory with Python workers here.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024

# Prime, so that regularly spaced ids are distributed evenly. The bitmap has at most about a million 64-bit words.
ID_FILTER_BITS = 2**26 - 5

# A key is hot if it has more than ROWS_PER_SALT rows and more than 1 / MAX_HOT_KEYS of all rows.
ROWS_PER_SALT = 2000
MAX_HOT_KEYS = 100_000


def measured(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint only if its actual size is small enough."""
    return broadcast_if_small(df, BROADCAST_THRESHOLD_BYTES)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names with special characters resolve."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with that name."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample about ``size`` rows (all rows if there are no more) by key hash, independently of partitioning."""
    return df.filter(f"pmod(xxhash64({key}), {max(df.count(), 1)}) < {size}")


def split_by_id_bitmap(
    df: DataFrame, other: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id may be in ``other`` and rows whose id definitely isn't.

    Only the former need to be shuffled for a join. The bitmap's size is bounded regardless of the number of ids.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bit_index = f"pmod(bigint({id_column}), {ID_FILTER_BITS})"
    word_index = exprs(**{word_col: f"{bit_index} div 64"})
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = materialize(
        other.withColumns(word_index)
        .groupBy(word_col)
        .agg(*aliased_columns(**{bits_col: f"bit_or({bit_mask})"}))
    )
    joined = df.withColumns(word_index).join(broadcast(bitmap), word_col, "left")
    candidates, unmatched = (
        joined.filter(f"({bits_col} & {bit_mask} <> 0) IS {test}")
        for test in ("TRUE", "NOT TRUE")
    )
    return candidates.select(*quoted_columns(df)), unmatched.select(*quoted_columns(df))


def salted_join(
    df: DataFrame, summary: DataFrame, key: str, lane_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Join ``df`` to ``summary``, which has one row per key and a ``count`` of the rows with that key.

    Adaptive query execution can't split a skewed join that directly follows an aggregate, so hot keys are salted
    here and their summary rows are replicated for each salt value. ``lane_rows`` is the target row count per salt.
    """
    summary = stored(summary)
    lane_rows = max(
        lane_rows,
        summary.selectExpr("coalesce(sum(count), 0)").first()[0] // MAX_HOT_KEYS,
    )
    num_salts = f"int(ceil(count / {lane_rows}))"
    hot_keys = broadcast(
        summary.filter(f"count > {lane_rows}").select(
            key, *aliased_columns(_lanes=num_salts)
        )
    )
    salt = pmod(xxhash64(*quoted_columns(df)), expr("coalesce(_lanes, 1)")).cast("int")
    salted = df.join(hot_keys, key, "left").select(
        *quoted_columns(df), salt.alias("_lane")
    )
    replicated = summary.withColumns(
        exprs(_lane=f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, "_lane"]).drop("_lane")


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Keep the row with the greatest ``order_columns`` values for each id. All rows with a null id are kept.

    Only the id column is shuffled to detect duplicates, and usually there are none.
    """
    counts = df.select(id_column).dropna().groupBy(id_column).count()
    duplicate_ids = measured(counts.filter("count > 1").drop("count"))
    if duplicate_ids.isEmpty():
        return df
    rank_col = unique_column_name(df, "place")
    order_by = [f"{column} DESC" for column in order_columns]
    top_rows = top_n_per_key(
        df.join(duplicate_ids, id_column, "left_semi"),
        [id_column],
        order_by,
        1,
        rank_col,
    )
    return (
        df.join(duplicate_ids, id_column, "left_anti")
        .union(top_rows.drop(rank_col))
        .select(*quoted_columns(df))
    )
