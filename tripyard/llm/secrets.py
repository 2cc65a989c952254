"""Secret scan of a whole corpus: credentials in texts, told apart by who else holds the same value.

Patterns alone cannot tell a live key from the example key of a tutorial. The
scan therefore counts, for every candidate value, the distinct owners and
repositories that hold it in a text of their own; copies of one text count once. A value that one owner holds looks live; a value
that many owners hold is a copied example. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare

#: Kind, pattern, group that holds the secret value, and its least length. Order breaks ties between spans.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
#: Values without any context, which only their ownership can mark as secrets: long runs that mix digits with both cases.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{24,}", 0, 24)

_FOUND = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of one pattern, as spans in characters.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    matches = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["before"])
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value")
        )
        kept = F.length(m["value"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.array_append(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    found = F.aggregate(matches, start, step, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_FOUND))


def scan_secrets(
    texts: DataFrame, id: str, text: str, owner: str, repository: str, max_owners: int = 1, max_repositories: int = 20
) -> DataFrame:
    """Credentials in every whole text: ``id``, ``secrets``, one row per input row.

    ``secrets`` is an array of structs sorted by start and kind: kind, start,
    end (in characters, end exclusive), owners and repositories (how many hold
    the same value), and live: true if at most ``max_owners`` owners and
    ``max_repositories`` repositories hold it. Copied values are listed too. Opaque
    values, which have no telling context, are listed if they lie outside the other spans.

    A null text is empty and has no secrets. A null owner or repository counts
    as one unknown owner or repository. Repeated rows and copies of a text are scanned each, and
    count once in the frequencies, for the first of their owners. Other columns are ignored.
    """
    prepare(texts.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    named = F.concat(*[_spans(content, i, *p) for i, p in enumerate(PATTERNS)])
    opaque = _spans(content, len(PATTERNS), *OPAQUE)
    scanned = texts.select(
        F.col(id).alias("id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        F.xxhash64(content).alias("version"), named.alias("named"), opaque.alias("opaque"),
    )
    alone = F.filter("opaque", lambda o: ~F.exists("named", lambda n: (n["start"] < o["end"]) & (o["start"] < n["end"])))
    hashed = F.transform(
        F.concat("named", F.when(F.size("opaque") == 0, F.col("opaque")).otherwise(alone)),
        lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"], F.sha2(s["value"], 256).alias("value")),
    )
    found = scanned.select("id", "owner", "repository", "version", hashed.alias("spans")).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    spans = found.where(F.size("spans") > 0).select("row", "owner", "repository", "version", F.explode("spans").alias("span"))
    holders = (
        spans.groupBy(F.col("span.value").alias("value"), "version")
        .agg(F.min(F.struct("owner", "repository")).alias("holder"))
        .select("value", "holder.owner", "holder.repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = (
        spans.join(holders, F.col("span.value") == holders["value"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.rank", "span.kind", "span.end", "owners", "repositories", live.alias("live")))).alias("secrets"))
    )
    listed = F.transform("secrets", lambda s: F.struct(s["kind"], s["start"], s["end"], s["owners"], s["repositories"], s["live"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,owners:bigint,repositories:bigint,live:boolean>>")
    return found.select("row", "id").join(judged, "row", "left").select(F.col("id").alias(id), F.coalesce(listed, none).alias("secrets"))
