"""Train/test split, category indexing, feature encoding and correlation screening.

Encoders are MLlib stages fitted on training rows only. Layout reports (which slot
of the feature vector means what) are computed as DataFrames from the same
frequency counts the indexers use.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.functions.labels import season
from delaylab.operators.profiling import feature_value_counts
from delaylab.operators.trees import coded
from delaylab.schema import SPLIT_KEY_COLUMNS, SPLIT_SALT


def split_key_hash(columns: list[str] = SPLIT_KEY_COLUMNS, salt: str = SPLIT_SALT) -> Column:
    """0-99 bucket of a row from the MD5 of its key columns joined by '|' plus ':salt'."""
    text = F.concat(F.concat_ws("|", *[F.col(c).cast("string") for c in columns]), F.lit(f":{salt}"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(100))


def split_rows(df: DataFrame, train_percent: int = 80, columns: list[str] | None = SPLIT_KEY_COLUMNS,
               salt: str = SPLIT_SALT, seed: int = 2021) -> DataFrame:
    """Tag each row 'train' or 'test' by a keyed hash.

    The side depends only on the row's key columns, so it is the same under any
    partitioning, order or cluster size, and identical rows fall on the same side.
    With ``columns=None`` a seeded random draw is used instead; that split is only
    repeatable while the input's partitioning stays the same.
    """
    if columns is None:
        return df.withColumn(
            "split", F.when(F.rand(seed) * 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))
        )
    return df.withColumn(
        "split", F.when(split_key_hash(columns, salt) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def with_season(df: DataFrame, month: str = "MONTH") -> DataFrame:
    return df.withColumn("SEASON", season(F.col(month)))


def category_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and value (as text): frequency and 0-based index, most frequent first,
    ties by the text ascending.

    One aggregate over all columns; the ranking window runs over the small table of
    distinct values per column.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    counts = (
        df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def encoder_stages(categorical: list[str], numeric: list[str], features: str = "features",
                   strict: bool = False) -> list:
    """Indexer, one-hot encoder and assembler stages.

    Non-strict stages keep unseen categories (they set no slot) and never fail on a
    value; strict ones raise on unseen or NULL categories.
    """
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    # A keeping indexer maps unseen values to one extra, last index; the encoder drops
    # the last category, so that index sets no slot and each block has one slot per
    # training value.
    return [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="error" if strict else "keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=not strict, handleInvalid="error"),
        VectorAssembler(inputCols=ohe + numeric, outputCol=features, handleInvalid="keep"),
    ]


def constant_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns holding at most one distinct non-NULL value (one aggregate pass).

    A one-hot block of such a column carries no information, and a strict encoder
    that drops the last level would leave it empty.
    """
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] <= 1]


def fit_features(train: DataFrame, categorical: list[str], numeric: list[str],
                 features: str = "features", strict: bool = False) -> PipelineModel:
    """Fit the encoders on training rows: one slot per training value, then numerics.

    Strict encoders refuse constant categorical columns up front, naming them.
    """
    if strict:
        constant = constant_columns(train, categorical)
        if constant:
            raise ValueError(f"constant categorical columns cannot be one-hot encoded: {constant}")
    return Pipeline(stages=encoder_stages(categorical, numeric, features, strict)).fit(train)


def step_ends(df: DataFrame, columns: list[str], steps: int = 32, places: int = 1000) -> dict[str, list[int]]:
    """The ends of at most ``steps`` ranges of each integer column, each with about as many rows or more.

    They come from exact counts of the values, so they are the same however the rows are
    partitioned. The driver takes ``places`` values of each column at most.
    """
    counts = feature_value_counts(df, [], columns).where("number is not null")
    column, below = Window.partitionBy("feature"), F.col("upto") - F.col("n")
    counts = counts.withColumn("upto", F.sum("n").over(column.orderBy("number"))).withColumn("total", F.sum("n").over(column))
    place = lambda rows: F.floor(rows * places / F.col("total"))
    found = counts.where((place(F.col("upto")) > place(below)) | (F.col("upto") == F.col("total"))).orderBy("feature", "number")
    ends: dict[str, list[int]] = {name: [] for name in columns}
    last = dict.fromkeys(columns, 0)
    for x in found.collect():
        if x.upto - last[x.feature] >= x.total / steps:
            ends[x.feature].append(x.number)
            last[x.feature] = x.upto
        elif x.upto == x.total:  # too few are left for a range of their own
            ends[x.feature][-1:] = [x.number]
    return ends


def in_steps(column: str, ends: list[int]) -> Column:
    """Each value of an integer column as the end of its range."""
    steps = F.when(F.lit(False), F.lit(0))
    for end in ends:
        steps = steps.when(F.col(column) <= end, end)
    return steps


def with_codes(df: DataFrame, train: DataFrame, encoder: PipelineModel, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Encoded rows with ``steps`` beside ``features``: a code for each column, which trees are fitted on.

    The ranges of the numbers come from the training rows. Trees try each range's end as a split.
    """
    sizes = [len(labels) for labels in encoder.stages[0].labelsArray]
    codes = coded([f"{c}__idx" for c in categorical], sizes, numeric, step_ends(train, numeric))
    return encoder.transform(df).select("*", codes)


def fit_label_indexer(df: DataFrame, labels: list[str]):
    """Index label values by frequency with MLlib and return the model with its mapping.

    The mapping (label, value, index) shows which index means late; ``IndexToString``
    built from the model turns predicted indexes back into label values.
    """
    model = StringIndexer(inputCols=labels, outputCols=[f"{c}__index" for c in labels],
                          stringOrderType="frequencyDesc").fit(df)
    spark = df.sparkSession
    mapping = spark.createDataFrame(
        [(c, v, i) for c, values in zip(labels, model.labelsArray) for i, v in enumerate(values)],
        "label_name string, value string, label_index int",
    )
    back = [IndexToString(inputCol=f"{c}__index", outputCol=f"{c}__value", labels=list(values))
            for c, values in zip(labels, model.labelsArray)]
    return model, mapping, back


def slot_layout(index: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Every vector slot: position, source column, category text and its frequency.

    Block offsets come from the per-column value counts (one small row per column).
    """
    spark = index.sparkSession
    sizes = {r["column_name"]: r["n"] for r in index.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, pos = [], 0
    for c in categorical:
        offsets.append((c, pos))
        pos += sizes.get(c, 0)
    offset_df = spark.createDataFrame(offsets, "column_name string, _offset int")
    cats = index.join(offset_df, "column_name").select(
        (F.col("_offset") + F.col("category_index")).cast("int").alias("slot"),
        "column_name", "value", "frequency",
    )
    nums = spark.createDataFrame(
        [(pos + i, c, None, None) for i, c in enumerate(numeric)],
        "slot int, column_name string, value string, frequency bigint",
    )
    return cats.unionByName(nums)


def encoder_slots(encoder: PipelineModel, categorical: list[str], numeric: list[str]) -> list[tuple[int, str, str | None]]:
    """Position, source column and category text of every slot that fitted encoders fill."""
    slots = [(c, value) for c, values in zip(categorical, encoder.stages[0].labelsArray) for value in values]
    return [(i, *slot) for i, slot in enumerate(slots + [(c, None) for c in numeric])]


def sparse_parts(vector: Column) -> list[Column]:
    """Size, non-zero indices and their values of a feature vector, as plain columns."""
    arr = vector_to_array(vector)
    nz = F.filter(F.transform(arr, lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda s: s["x"] != 0)
    return [
        F.size(arr).cast("int").alias("size"),
        F.transform(nz, lambda s: s["i"]).cast("array<int>").alias("indices"),
        F.transform(nz, lambda s: s["x"]).alias("values"),
    ]


def sparse_encoding(indexed: DataFrame, categorical: list[str], numeric: list[str],
                    sizes: list[int]) -> list[Column]:
    """Size, non-zero slots and their values of each row's feature vector, computed from
    the fitted indexer's output without building the vector.

    Category ``c`` with index ``k`` sets slot ``offset(c) + k`` to 1.0 unless ``k`` is the
    unseen-value index (``sizes[c]``); numeric column ``j`` sets its slot to the value
    when it is not 0. Slots come out ascending because blocks are laid out in order.
    """
    entries, offset = [], 0
    for c, size in zip(categorical, sizes):
        idx = F.col(f"{c}__idx")
        entries.append(F.when(idx < size, F.struct((F.lit(offset) + idx).cast("int").alias("i"), F.lit(1.0).alias("x"))))
        offset += size
    for j, c in enumerate(numeric):
        v = F.col(c).cast("double")
        entries.append(F.when(v != 0, F.struct(F.lit(offset + j).alias("i"), v.alias("x"))))
    kept = F.array_compact(F.array(*entries))
    return [
        F.lit(offset + len(numeric)).cast("int").alias("size"),
        kept["i"].alias("indices"),
        kept["x"].alias("values"),
    ]


def screen_correlations(df: DataFrame, label: Column, numeric: list[str], categorical: list[str],
                        min_abs: float = 0.01) -> DataFrame:
    """Pearson r between a 0/1 label and each numeric column and each category level.

    Numeric r uses population moments from one aggregate. For a level with ``n`` rows
    and ``p`` positives among ``N`` rows with ``P`` positives,
    ``r = (N p - n P) / sqrt(n (N - n) P (N - P))``, so every level of every column
    comes from one grouped count: no indicator matrix is built. r is NULL when either
    side is constant.
    """
    y = label.cast("double")
    base = df.select(y.alias("_y"), *[F.col(c) for c in set(numeric) | set(categorical)])
    aggs = [F.count(F.lit(1)).alias("_N"), F.sum("_y").alias("_P")]
    for i, c in enumerate(numeric):
        v = F.col(c).cast("double")
        aggs += [F.covar_pop(v, F.col("_y")).alias(f"_cov{i}"), F.stddev_pop(v).alias(f"_sd{i}")]
    # One pass for the numeric moments and the label totals; the result is one row.
    stats = base.agg(*aggs, F.stddev_pop("_y").alias("_sdy")).first()
    N, P = float(stats["_N"]), float(stats["_P"] or 0.0)

    def numeric_r(i: int):
        cov, sd, sdy = stats[f"_cov{i}"], stats[f"_sd{i}"], stats["_sdy"]
        if cov is None or not sd or not sdy:
            return None
        return float(cov / (sd * sdy))

    spark = df.sparkSession
    num_rows = spark.createDataFrame(
        [(c, None, numeric_r(i)) for i, c in enumerate(numeric)], "column_name string, level string, r double"
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in categorical])
    )
    levels = (
        base.select(pairs.alias("p"), "_y").select("p.*", "_y")
        .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_p"))
    )
    n, p = F.col("_n").cast("double"), F.col("_p").cast("double")
    denom = F.sqrt(n * (F.lit(N) - n) * F.lit(P) * F.lit(N - P))
    cat_rows = levels.select("column_name", "level",
                             F.when(denom > 0, (F.lit(N) * p - n * F.lit(P)) / denom).alias("r"))
    out = num_rows.unionByName(cat_rows)
    return out.withColumn("kept", F.coalesce(F.abs(F.col("r")) > F.lit(min_abs), F.lit(False)))


def label_index(df: DataFrame, labels: list[str]) -> DataFrame:
    """Per label and value: training frequency and index by frequency (ties by text)."""
    idx = category_index(df, labels)
    return idx.select(
        F.col("column_name").alias("label_name"), F.col("value").cast("int").alias("value"),
        "frequency", F.col("category_index").alias("label_index"),
    )
