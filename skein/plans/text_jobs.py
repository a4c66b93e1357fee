"""Jobs over flat text files: word counts, score files, readings, spend and profit lines.

Each job reads the lines of one folder of ``text_files`` (path prefix pushed to
the scan) and splits fields at single spaces the way line-oriented jobs do:
inner and leading empty fields are kept, trailing empty fields are dropped.
Aggregations are plain ``groupBy`` with map-side partial aggregation; totals
that need an order (rankings, positions) use the range-sliced global ordering
operator instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import (field, is_blank, parse_decimal, parse_whole, split_keep_inner,
                                  strip_punctuation, strip_ws)
from skein.operators.ordering import WindowSpec, global_row_number, ordered_window
from skein.operators.ranks import rank_values
from skein.session import scratch_path, shuffle_partitions
from skein.sources.tables import read_lines

SUBJECTS = ["math", "english", "physics", "history"]
REGIONS = ["bj", "sh", "sz"]


# ------------------------------------------------------------------ word counts

def count_tokens(lines: DataFrame, tokens) -> DataFrame:
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every token, splitting at single spaces; case and punctuation kept."""
    return count_tokens(lines, split_keep_inner("line"))


def word_count_clean(lines: DataFrame) -> DataFrame:
    """Skip blank lines, delete Unicode punctuation, then count tokens."""
    kept = lines.where(~is_blank("line"))
    return count_tokens(kept, split_keep_inner(strip_punctuation("line")))


def banded_words(lines: DataFrame, bounds: tuple[int, int] = (2, 3)) -> DataFrame:
    """Non-blank trimmed tokens with counts and a length band: <= 2, 3, longer."""
    tok = lines.select(F.explode(split_keep_inner("line")).alias("w"))
    tok = tok.where(~is_blank("w")).select(strip_ws("w").alias("word"))
    counted = tok.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    length = F.length("word")
    band = F.when(length <= bounds[0], 0).when(length == bounds[1], 1).otherwise(2)
    return counted.withColumn("band", band.cast("int"))


def write_bands(words: DataFrame, path: str) -> None:
    """One folder per band; every file sorted by word, files in word order."""
    n = shuffle_partitions(words.sparkSession)
    (words.repartitionByRange(n, "band", "word").sortWithinPartitions("band", "word")
     .write.mode("overwrite").partitionBy("band").parquet(path))


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line").distinct()


# ------------------------------------------------------------ name-score lines

def name_scores(lines: DataFrame) -> DataFrame:
    """``(name, score)`` from 'name score' lines; short or non-numeric lines skipped."""
    f = split_keep_inner("line")
    parsed = lines.select(f.alias("f")).select(
        field(F.col("f"), 0).alias("name"), parse_whole(field(F.col("f"), 1)).alias("score"),
        F.size("f").alias("_k"))
    return parsed.where((F.col("_k") >= 2) & F.col("score").isNotNull()).drop("_k")


def rounded_average(scores: DataFrame, scale: int = 3) -> DataFrame:
    """Mean score per name, rounded half up to ``scale`` decimals, as an exact decimal."""
    agg = scores.groupBy("name").agg(F.sum("score").alias("_s"), F.count(F.lit(1)).alias("n"))
    mean = F.col("_s").cast("decimal(20,0)") / F.col("n")
    return agg.select("name", F.round(mean, scale).cast(f"decimal(20,{scale})").alias("avg"), "n")


def sort_scores(scores: DataFrame) -> DataFrame:
    """Every parsed line with its position in score-descending, name-ascending order."""
    ranked = global_row_number(scores, [F.col("score").desc(), F.col("name").asc()])
    return ranked.select(F.col("position").cast("long").alias("position"), "name",
                         F.col("score").cast("long").alias("score"))


# --------------------------------------------------------------------- readings

def yearly_min_max(lines: DataFrame) -> DataFrame:
    """Min and max reading per year from fixed-width lines (year at 9-12, value last 4)."""
    year = parse_whole(F.substring("line", 9, 4), "int")
    value = parse_whole(F.substring("line", -4, 4), "int")
    parsed = lines.where(F.length("line") >= 12).select(year.alias("year"), value.alias("v"))
    return (parsed.where(F.col("year").isNotNull() & F.col("v").isNotNull())
            .groupBy("year").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value")))


# ------------------------------------------------------------------------ spend

def spend_records(lines: DataFrame) -> DataFrame:
    """``phone address name amount`` lines with a whole-number amount."""
    f = split_keep_inner("line")
    p = lines.select(f.alias("f")).select(
        field(F.col("f"), 0).alias("phone"), field(F.col("f"), 1).alias("address"),
        field(F.col("f"), 2).alias("name"), parse_whole(field(F.col("f"), 3)).alias("amount"),
        F.size("f").alias("_k"))
    return p.where((F.col("_k") >= 4) & F.col("amount").isNotNull()).drop("_k")


def spend_by_region(spend: DataFrame) -> DataFrame:
    """Total per region bucket and name; contact from the smallest (phone, address)."""
    region = F.when(F.col("address").isin(*REGIONS), F.col("address")).otherwise(F.lit("other"))
    agg = spend.withColumn("region", region).groupBy("region", "name").agg(
        F.sum("amount").alias("total"), F.min(F.struct("phone", "address")).alias("_c"))
    return agg.select("region", "name", "total", F.col("_c.phone").alias("phone"),
                      F.col("_c.address").alias("address"))


def write_regions(totals: DataFrame, path: str) -> None:
    """One output folder per region bucket."""
    totals.write.mode("overwrite").partitionBy("region").parquet(path)


# ---------------------------------------------------------------- subject files

def subject_lines(lines: DataFrame) -> DataFrame:
    """``(subject, id, name, score)`` from score files tagged by file name."""
    fname = F.regexp_extract("path", r"[^/]+$", 0)
    subject = F.lit(None).cast("string")
    for s in reversed(SUBJECTS):
        subject = F.when(fname.startswith(s), F.lit(s)).otherwise(subject)
    f = split_keep_inner("line")
    p = lines.select(subject.alias("subject"), f.alias("f")).select(
        "subject", field(F.col("f"), 0).alias("id"), field(F.col("f"), 1).alias("name"),
        parse_whole(field(F.col("f"), 2), "int").alias("score"), F.size("f").alias("_k"))
    return p.where(F.col("subject").isNotNull() & (F.col("_k") >= 3)
                   & F.col("score").isNotNull()).drop("_k")


def merge_subject_scores(scored: DataFrame) -> DataFrame:
    """One row per name, a summed column per subject, 0 when absent."""
    cols = [F.coalesce(F.sum(F.when(F.col("subject") == s, F.col("score").cast("long"))),
                       F.lit(0)).alias(s) for s in SUBJECTS]
    return scored.groupBy("name").agg(*cols)


def subject_score_ranks(scored: DataFrame) -> DataFrame:
    """rank, dense rank and row number of scores within each subject."""
    order = [F.col("score").desc(), F.col("name").asc(), F.col("id").asc()]
    numbered = ordered_window(scored, ["subject"], order, order, [WindowSpec("row_num", "row_number")])
    ranked = rank_values(numbered, "score", ["subject"], "rnk", "dense_rnk")
    return ranked.select("subject", "id", "name", "score", *[
        F.col(c).cast("int").alias(c) for c in ("rnk", "dense_rnk", "row_num")])


# ----------------------------------------------------------------------- profit

def profit_lines(lines: DataFrame) -> DataFrame:
    f = split_keep_inner("line")
    p = lines.select(f.alias("f")).select(
        parse_whole(field(F.col("f"), 0), "int").alias("quarter"),
        field(F.col("f"), 1).alias("company"),
        parse_decimal(field(F.col("f"), 2), "decimal(30,8)").alias("income"),
        parse_decimal(field(F.col("f"), 3), "decimal(30,8)").alias("cost"),
        F.size("f").alias("_k"))
    return p.where((F.col("_k") >= 4) & F.col("quarter").isNotNull() & F.col("company").isNotNull()
                   & F.col("income").isNotNull() & F.col("cost").isNotNull()).drop("_k")


def profit_ranking(profits: DataFrame) -> DataFrame:
    """Exact decimal profit per quarter and company, ranked high to low."""
    agg = profits.groupBy("quarter", "company").agg(
        F.sum(F.col("income") - F.col("cost")).cast("decimal(38,2)").alias("profit"))
    ranked = global_row_number(agg, [F.col("profit").desc(), F.col("quarter").desc(),
                                     F.col("company").asc()], out="rank")
    return ranked.select("quarter", "company", "profit", F.col("rank").cast("int").alias("rank"))


def write_in_order(df: DataFrame, order_col: str, path: str, fmt: str = "parquet") -> None:
    """Write with files and rows in ``order_col`` order."""
    df.orderBy(order_col).write.mode("overwrite").format(fmt).save(path)


# ---------------------------------------------------------------------- masking

def mask_name(c, keep: int = 1, fill: str = "*"):
    """Keep the first ``keep`` characters and pad with ``fill`` to the original length."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_blank(c), F.lit("")).otherwise(F.rpad(F.left(c, F.lit(keep)), F.length(c), fill))


def mask_phone(c, head: int = 3, tail: int = 4, fill: str = "*", digits: int = 11):
    """Hide the middle of a ``digits``-digit number; blank gives ''; other values NULL."""
    if head + tail >= digits:
        raise ValueError("head + tail must leave something to mask")
    c = F.col(c) if isinstance(c, str) else c
    masked = F.concat(F.left(c, F.lit(head)), F.lit(fill * (digits - head - tail)),
                      F.right(c, F.lit(tail)))
    return (F.when(c.rlike(f"^[0-9]{{{digits}}}$"), masked)
            .when(is_blank(c), F.lit("")).otherwise(F.lit(None)))


def masked_spend(lines: DataFrame) -> DataFrame:
    f = split_keep_inner("line")
    p = lines.select(f.alias("f")).where(F.size("f") >= 3)
    return p.select(mask_phone(field(F.col("f"), 0)).alias("phone_masked"),
                    field(F.col("f"), 1).alias("address"),
                    mask_name(field(F.col("f"), 2)).alias("name_masked"),
                    field(F.col("f"), 3).alias("amount"))


# ------------------------------------------------------------------ compaction

def compact_lines(lines: DataFrame, target: str, files: int = 2, mode: str = "overwrite") -> None:
    """Rewrite many small files as at most ``files`` text files at ``target``.

    The inputs are only read; ``mode`` is 'overwrite' or 'append'.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be overwrite or append")
    lines.select("line").repartition(files).write.mode(mode).text(target)


# ------------------------------------------------------------------------ queries

def q_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the word files, split at single spaces."""
    return word_count(read_lines(spark, tables_dir, "words/"))


def q_word_count_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts after skipping blank lines and deleting punctuation."""
    return word_count_clean(read_lines(spark, tables_dir, "words/"))


def q_banded_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written in three length bands, sorted by word in each band."""
    path = scratch_path(spark, "banded_word_count")
    write_bands(banded_words(read_lines(spark, tables_dir, "words/")), path)
    return spark.read.schema("word string, n bigint, band int").parquet(path)


def q_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct lines of the word files."""
    return distinct_lines(read_lines(spark, tables_dir, "words/"))


def q_rounded_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per name, rounded half up to three decimals."""
    return rounded_average(name_scores(read_lines(spark, tables_dir, "grades/")))


def q_sort_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-score lines in score order, written in that order."""
    path = scratch_path(spark, "sort_scores")
    write_in_order(sort_scores(name_scores(read_lines(spark, tables_dir, "grades/"))),
                   "position", path)
    return spark.read.parquet(path)


def q_yearly_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum reading per year from fixed-width lines."""
    return yearly_min_max(read_lines(spark, tables_dir, "readings/"))


def q_spend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per name and region bucket, written one folder per region."""
    path = scratch_path(spark, "spend_by_region")
    write_regions(spend_by_region(spend_records(read_lines(spark, tables_dir, "spend/"))), path)
    back = spark.read.schema("name string, total bigint, phone string, address string, "
                             "region string").parquet(path)
    return back.select("region", "name", "total", "phone", "address")


def q_merge_subject_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per name with a summed score column per subject."""
    return merge_subject_scores(subject_lines(read_lines(spark, tables_dir, "scores/")))


def q_subject_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, dense rank and row number of scores within each subject."""
    return subject_score_ranks(subject_lines(read_lines(spark, tables_dir, "scores/")))


def q_profit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per quarter and company, ranked and written in rank order."""
    path = scratch_path(spark, "profit_ranking")
    write_in_order(profit_ranking(profit_lines(read_lines(spark, tables_dir, "profit/"))),
                   "rank", path)
    return spark.read.parquet(path)


def q_masked_spend_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend lines with masked names and phone numbers."""
    return masked_spend(read_lines(spark, tables_dir, "spend/"))


def q_text_file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word files rewritten as two files, read back."""
    target = scratch_path(spark, "compacted")
    compact_lines(read_lines(spark, tables_dir, "words/"), target, files=2, mode="overwrite")
    return spark.read.text(target).select(F.col("value").alias("line"))


# ------------------------------------------------------------------ reference SQL

def _split_sql(x: str) -> str:
    return (f"CASE WHEN {x} = '' THEN [''] WHEN regexp_replace({x}, ' +$', '') = '' "
            f"THEN []::VARCHAR[] ELSE string_split(regexp_replace({x}, ' +$', ''), ' ') END")


def _lines_sql(folder: str) -> str:
    return f"(SELECT path, line FROM text_files WHERE starts_with(path, '{folder}'))"


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({_split_sql('line')}) AS word FROM {_lines_sql('words/')}) GROUP BY word"""

WORD_COUNT_CLEAN_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({_split_sql("regexp_replace(line, '\\p{P}', '', 'g')")}) AS word
  FROM {_lines_sql('words/')} WHERE regexp_matches(line, '\\S')) GROUP BY word"""

BANDED_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n,
       CAST(CASE WHEN length(word) <= 2 THEN 0 WHEN length(word) = 3 THEN 1 ELSE 2 END AS INTEGER) AS band
FROM (SELECT regexp_replace(w, '^\\s+|\\s+$', '', 'g') AS word FROM (
        SELECT unnest({_split_sql('line')}) AS w FROM {_lines_sql('words/')})
      WHERE regexp_matches(w, '\\S'))
GROUP BY word"""

DISTINCT_LINES_SQL = f"SELECT DISTINCT line FROM {_lines_sql('words/')}"

_NAME_SCORES_SQL = f"""
scores AS (
  SELECT f[1] AS name, CAST(f[2] AS BIGINT) AS score FROM (
    SELECT {_split_sql('line')} AS f FROM {_lines_sql('grades/')})
  WHERE len(f) >= 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$'))"""

ROUNDED_AVERAGE_SQL = f"""WITH {_NAME_SCORES_SQL}
SELECT name,
       CAST(sign(s) * ((2 * abs(s) * 1000 + n) // (2 * n)) / 1000 AS DECIMAL(20,3)) AS avg, n
FROM (SELECT name, sum(score)::HUGEINT AS s, count(*) AS n FROM scores GROUP BY name)"""

SORT_SCORES_SQL = f"""WITH {_NAME_SCORES_SQL}
SELECT row_number() OVER (ORDER BY score DESC, name) AS position, name, score FROM scores"""

YEARLY_MIN_MAX_SQL = f"""
SELECT year, min(v) AS min_value, max(v) AS max_value FROM (
  SELECT CAST(substr(line, 9, 4) AS INTEGER) AS year, CAST(right(line, 4) AS INTEGER) AS v
  FROM {_lines_sql('readings/')}
  WHERE length(line) >= 12 AND regexp_matches(substr(line, 9, 4), '^[+-]?[0-9]+$')
    AND regexp_matches(right(line, 4), '^[+-]?[0-9]+$'))
GROUP BY year"""

_SPEND_SQL = f"""
spend AS (
  SELECT f[1] AS phone, f[2] AS address, f[3] AS name, CAST(f[4] AS BIGINT) AS amount FROM (
    SELECT {_split_sql('line')} AS f FROM {_lines_sql('spend/')})
  WHERE len(f) >= 4 AND regexp_matches(f[4], '^[+-]?[0-9]+$'))"""

SPEND_BY_REGION_SQL = f"""WITH {_SPEND_SQL}
SELECT region, name, sum(amount) AS total, min({{'p': phone, 'a': address}}).p AS phone,
       min({{'p': phone, 'a': address}}).a AS address
FROM (SELECT *, CASE WHEN address IN ('bj', 'sh', 'sz') THEN address ELSE 'other' END AS region
      FROM spend) GROUP BY region, name"""

_SUBJECT_SQL = f"""
scored AS (
  SELECT subject, f[1] AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS score FROM (
    SELECT CASE WHEN starts_with(fn, 'math') THEN 'math' WHEN starts_with(fn, 'english') THEN 'english'
                WHEN starts_with(fn, 'physics') THEN 'physics'
                WHEN starts_with(fn, 'history') THEN 'history' END AS subject,
           {_split_sql('line')} AS f
    FROM (SELECT regexp_extract(path, '[^/]+$', 0) AS fn, line FROM {_lines_sql('scores/')}))
  WHERE subject IS NOT NULL AND len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$'))"""

MERGE_SUBJECT_SCORES_SQL = f"""WITH {_SUBJECT_SQL}
SELECT name,
  coalesce(sum(score) FILTER (WHERE subject = 'math'), 0)::BIGINT AS math,
  coalesce(sum(score) FILTER (WHERE subject = 'english'), 0)::BIGINT AS english,
  coalesce(sum(score) FILTER (WHERE subject = 'physics'), 0)::BIGINT AS physics,
  coalesce(sum(score) FILTER (WHERE subject = 'history'), 0)::BIGINT AS history
FROM scored GROUP BY name"""

SUBJECT_SCORE_RANKS_SQL = f"""WITH {_SUBJECT_SQL}
SELECT subject, id, name, score,
  CAST(rank() OVER (PARTITION BY subject ORDER BY score DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY subject ORDER BY score DESC) AS INTEGER) AS dense_rnk,
  CAST(row_number() OVER (PARTITION BY subject ORDER BY score DESC, name, id) AS INTEGER) AS row_num
FROM scored"""

PROFIT_RANKING_SQL = f"""
WITH p AS (
  SELECT CAST(f[1] AS INTEGER) AS quarter, f[2] AS company,
         CAST(f[3] AS DECIMAL(30,8)) AS income, CAST(f[4] AS DECIMAL(30,8)) AS cost FROM (
    SELECT {_split_sql('line')} AS f FROM {_lines_sql('profit/')})
  WHERE len(f) >= 4 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
    AND regexp_matches(f[3], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
    AND regexp_matches(f[4], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')),
agg AS (SELECT quarter, company, CAST(sum(income - cost) AS DECIMAL(38,2)) AS profit
        FROM p GROUP BY quarter, company)
SELECT quarter, company, profit,
       CAST(row_number() OVER (ORDER BY profit DESC, quarter DESC, company) AS INTEGER) AS rank
FROM agg"""

MASKED_SPEND_EXPORT_SQL = f"""
SELECT CASE WHEN regexp_matches(f[1], '^[0-9]{{11}}$') THEN left(f[1], 3) || '****' || right(f[1], 4)
            WHEN NOT regexp_matches(f[1], '\\S') THEN '' END AS phone_masked,
       f[2] AS address,
       CASE WHEN NOT regexp_matches(f[3], '\\S') THEN ''
            ELSE rpad(left(f[3], 1), CAST(length(f[3]) AS INTEGER), '*') END AS name_masked,
       f[4] AS amount
FROM (SELECT {_split_sql('line')} AS f FROM {_lines_sql('spend/')}) WHERE len(f) >= 3"""

TEXT_FILE_COMPACTION_SQL = f"SELECT line FROM {_lines_sql('words/')}"
