"""Find secrets in texts: known forms by pattern, unknown ones by how random they look.

Three patterns find assignments, access keys and long hex strings. Any other
unbroken run of key-like characters is a candidate for the randomness battery:
its encoding is inferred, then the spread of its characters over that alphabet
(chi-squared), the changes between character classes (runs) and the correlation
of neighbours (serial correlation) are tested. The chi-squared figure also
gives the chance that ordinary text of that length looks this even; these
chances go through false-discovery control within bands of similar length, so
short words that look random by luck are not reported.

Everything is a column expression: texts never leave the row they are in, and
only counts per band and chance are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import scratch_path
from skein.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_LIKE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Expected share of ordinary strings among the reported random ones.
FALSE_DISCOVERIES = 0.01
#: Chance that two characters of ordinary text are equal.
TEXT_COINCIDENCE = 0.065
#: Standard deviations from a random string that the runs and serial tests allow.
MOST_DEVIATIONS = 3.3
BANDS = (20, 28, 40, 64)


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points, end exclusive.

    The gaps between matches come from splitting at the same pattern, so
    positions are running sums of lengths. ``keep`` tests a match's second group.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if keep else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("hit"), groups.alias("group"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(acc, part):
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                                part["hit"].alias("value")))
        good = part["hit"].isNotNull() & (keep(part["group"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(acc["found"], span)).otherwise(acc["found"])
                        .alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda acc: acc["found"])).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """The chance of a standard normal value below ``z``, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(300.0), -1.5976 * z - 0.07056 * F.pow(z, F.lit(3)))))


def _evidence(value: Column) -> Column:
    """-log10 of the chance that ordinary text looks this random; 0 if a test speaks against it."""
    n = F.length(value).cast("double")
    alphabet = (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(value.rlike("^([a-z]+|[A-Z]+)$"), 26)
                .when(value.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), 36).when(value.rlike("^[A-Za-z0-9]+$"), 62)
                .otherwise(64).cast("double"))
    letters = F.split(value, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0),
                          lambda a, c: a + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
    chi = alphabet / n * squares - n
    excess = F.greatest(alphabet * TEXT_COINCIDENCE - 1, F.lit(0.3))
    as_text = (chi - (alphabet - 1) - (n - 1) * excess) / F.sqrt(2 * (alphabet - 1) + 4 * n * excess)
    uneven = (chi - (alphabet - 1)) / F.sqrt(2 * (alphabet - 1))
    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    mean = total(codes) / n
    neighbours = total(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                                  lambda a, b: a * b))
    ends = F.element_at(codes, 1) + F.element_at(codes, -1)
    spread = total(F.transform(codes, lambda x: x * x)) - n * mean * mean
    serial = (neighbours - mean * (total(codes) * 2 - ends) + (n - 1) * mean * mean) / F.greatest(
        spread, F.lit(1e-9)) * F.sqrt(n)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    runs = F.length(F.regexp_replace(classes, r"(.)\1+", "$1")).cast("double")
    same = F.aggregate(F.array_distinct(F.split(classes, "")), F.lit(0.0),
                       lambda a, c: a + F.pow((n - F.length(F.replace(classes, c, F.lit("")))) / n, F.lit(2)))
    changes = (n - 1) * (1 - same)
    uneven_runs = (runs - 1 - changes) / F.sqrt(F.greatest(changes * same, F.lit(1.0)))
    random = (uneven <= MOST_DEVIATIONS) & (F.abs(serial) <= MOST_DEVIATIONS) & (F.abs(uneven_runs) <= MOST_DEVIATIONS)
    return F.when(random, F.round(-F.log10(_normal_tail(as_text)), 1)).otherwise(0.0)


def _band(span: Column) -> Column:
    length = span["end"] - span["start"]
    return sum(((length >= b).cast("int") for b in BANDS), F.lit(0))


def _cutoffs(scanned: DataFrame) -> dict[int, float]:
    """The evidence needed in each length band to hold the share of false discoveries.

    Benjamini and Hochberg's rule on a histogram: at most one row for each band
    and tenth of a unit of evidence, so its size does not grow with the corpus.
    """
    c = scanned.select(F.explode("candidates").alias("c")).select(
        _band(F.col("c")).alias("band"), F.col("c.evidence").alias("evidence"))
    counts = c.groupBy("band", "evidence").agg(F.count(F.lit(1)).alias("n"))
    stronger = Window.partitionBy("band").orderBy(F.desc("evidence"))
    ranked = counts.select("band", "evidence", F.sum("n").over(stronger).alias("rank"),
                           F.sum("n").over(Window.partitionBy("band")).alias("all"))
    good = F.pow(F.lit(10.0), -F.col("evidence")) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all")
    rows = ranked.where(good & (F.col("evidence") > 0)).groupBy("band").agg(F.min("evidence").alias("least")).collect()
    return {r["band"]: r["least"] for r in rows}


def find_secrets(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``secrets``, an array of ``(start, kind, end)`` sorted by start, to ``docs``.

    ``kind`` indexes ``KINDS``. Positions are code points of ``text``, ends
    exclusive. A null or empty text has an empty array. Random strings are
    reported only where no pattern has matched. Every row is scanned on its own,
    so repeated rows and ids are fine; a column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(_spans(text, ASSIGN, 0, lambda g: F.length(g) >= 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    row = F.struct(*[c for c in docs.columns if c != "secrets" and (keep_text or c != "text")])
    scanned = docs.select(row.alias("row"), known.alias("known"), _spans(text, KEY_LIKE, 3).alias("runs"))

    def free(run):
        return ~F.exists("known", lambda k: (k["start"] < run["end"]) & (k["end"] > run["start"]))

    candidates = F.transform(F.filter("runs", free), lambda r: F.struct(
        r["start"].alias("start"), r["kind"].alias("kind"), r["end"].alias("end"),
        _evidence(r["value"]).alias("evidence")))
    plain = F.transform("known", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    path = scratch_path(docs.sparkSession, "secrets")
    scanned.select("row", plain.alias("secrets"), candidates.alias("candidates")).write.parquet(path)
    scanned = docs.sparkSession.read.parquet(path)
    cutoffs = _cutoffs(scanned)

    def significant(c):
        tests = [(_band(c) == band) & (c["evidence"] >= least) for band, least in cutoffs.items()]
        return F.coalesce(*[F.when(t, True) for t in tests], F.lit(False))

    found = F.transform(F.filter("candidates", significant), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return scanned.select("row.*", F.array_sort(F.concat("secrets", found)).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans count as one."""
    def cut(acc, s):
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        fresh = F.when(s["start"] >= acc["at"], F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], fresh).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(spans, start, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def q_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, keep_text=False)

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    by_pattern = spans_text(F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(by_pattern, 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"), count(3))
