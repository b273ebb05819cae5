"""Credentials in texts: assigned secrets, access identifiers, hex keys, and weaker parts found near them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircask.session import materialize, run_dir

# Kinds in the order in which spans of one start are listed. The first three stand on their own.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
    "endpoint": r"""(?:https?|ftp|s3|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+""",
}
BASE = ("assign", "access", "hex")
SHORTEST_VALUE = 6
# A weak part counts only with one of these other parts in its scope.
COMPLEMENTS = {"key": ("access",), "endpoint": ("assign", "access")}
SCOPE = 300


def _pieces(text: Column, pattern: str) -> Column:
    """For each match the length of the text since the previous match, and the match itself; null without matches."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length).alias("gap")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    return F.when(text.rlike(pattern), F.arrays_zip(gaps, hits))


def _located(scanned: DataFrame) -> DataFrame:
    """(row, kind, start, end, hit) of every match, in code points with the end excluded."""
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("pieces")) for k in PATTERNS]))
    pieces = scanned.select("row", kinds.alias("found")).where("found.pieces is not null") \
        .select("row", "found.kind", F.posexplode("found.pieces").alias("i", "piece")).where("piece.hit is not null")
    end = F.sum(F.col("piece.gap") + F.char_length("piece.hit")).over(Window.partitionBy("row", "kind").orderBy("i"))
    return pieces.withColumn("end", end) \
        .select("row", "kind", (F.col("end") - F.char_length("piece.hit")).alias("start"), "end", "piece.hit")


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a complementary part within `scope` characters.

    Positions fall into cells as wide as the scope. A part meets only the parts
    that reach into the cells that its scope touches, so no pair of distant
    parts is formed.
    """
    cells = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))
    weak = spans.where(F.col("kind").isin(*COMPLEMENTS)).withColumn("cell", F.explode(cells))
    wanted = F.explode(F.array(*[F.struct(F.lit(weak_kind).alias("weak"), F.lit(kind).alias("kind"))
                                 for weak_kind, kinds in COMPLEMENTS.items() for kind in kinds])).alias("pair")
    others = spans.where(F.col("kind").isin(*BASE)).select("*", wanted).where("pair.kind = kind") \
        .select(F.col("row").alias("in_row"), F.col("pair.weak").alias("weak"), F.col("start").alias("from"),
                F.col("end").alias("to"),
                F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("in_cell"))
    near = (F.col("row") == F.col("in_row")) & (F.col("kind") == F.col("weak")) & (F.col("cell") == F.col("in_cell")) \
        & (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope)
    return weak.join(others, near, "left_semi").select("row", "kind", "start", "end").distinct()


def _count(kind: str) -> Column:
    return F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base, spans) of every row.

    `spans` lists kind:start:end of all parts by start, in code points with the
    end excluded, and `base` those that stand on their own: a value assigned to
    a secret's name, an access identifier, a long hex string. A bare secret key
    is listed only near an access identifier, and an endpoint only near an
    identifier or an assigned value. Null and empty texts have no spans. Every
    row gives a row, with repeated or null ids too; other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "credentials")
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                      F.monotonically_increasing_id().alias("row"),
                                      *[_pieces(text, p).alias(k) for k, p in PATTERNS.items()]), f"{folder}/scanned")
    found = _located(scanned)
    value = F.regexp_extract("hit", PATTERNS["assign"], 1)
    assigned_to = F.max(F.when(F.col("kind") == "assign", F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    base = found.where(F.col("kind").isin(*BASE) & ((F.col("kind") != "assign") | (F.length(value) >= SHORTEST_VALUE)))
    # The value of an assignment, or a part of it, isn't a bare key as well.
    weak = found.withColumn("assigned_to", F.coalesce(assigned_to, F.lit(0))) \
        .where(F.col("kind").isin(*COMPLEMENTS) & ((F.col("kind") != "key") | (F.col("assigned_to") < F.col("end"))))
    columns = ["row", "kind", "start", "end"]
    spans = materialize(base.select(columns).unionByName(weak.select(columns)), f"{folder}/spans")
    kept = spans.where(F.col("kind").isin(*BASE)).unionByName(_linked(spans, scope))
    place = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    listed = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "kind", "end")))
                                     .alias("all"))
    rows = scanned.select("row", "doc_id").join(listed, "row", "left") \
        .withColumn("all", F.coalesce("all", F.array().cast(listed.schema["all"].dataType)))
    return rows.select("doc_id", *map(_count, BASE),
                       _listing(F.filter("all", lambda s: s["kind"].isin(*BASE))).alias("base"),
                       _listing(F.col("all")).alias("spans"))
