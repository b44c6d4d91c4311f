"""Secret scan that tells live credentials from copied examples.

Patterns find credential-like spans in every text.  A digest of each value is
counted over distinct owners and repositories of the whole collection.  A value
that several owners hold is an example that people copy, and so is one that its only
owner has in very many repositories, such as a template's; any other looks live.
Long opaque tokens are too common to report on their own, so they are added only
when they look live.

Null texts count as empty.  Repeated rows are scanned one by one.  A null owner
or repository counts as one of its own.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.written import written


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, the group that holds the value, and the
    least length of that value."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 1, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Opaque tokens: reported only if they look live.
OPAQUE = Kind("opaque", r"[A-Za-z0-9+/_-]{24,}", 0, 24)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,digest:string>>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind, as code point offsets.

    Splitting at a pattern gives the text between its matches, so the lengths
    of both, added up in turn, give every match's offset.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        value = F.regexp_extract(pair["found"], kind.pattern, kind.group)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.sha2(value, 256).alias("digest"))
        keep = F.length(value) >= kind.least
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.expr(f"cast(array() as {_SPANS})")
    pairs = F.arrays_zip(between.alias("between"), found.alias("found"))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")),
                         step, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), walked).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scanned(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
            example_owners: int = 2, example_repositories: int = 100) -> DataFrame:
    """Secrets of every document.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``repository``
    and ``owner``.  Returns ``doc_id``, ``base`` (spans of the fixed kinds by
    start), ``spans`` (those and live-looking opaque tokens), ``n_live`` and
    ``n_example`` (base spans by verdict) and ``held``: for each of ``spans``, how many
    ``owners`` and ``repositories`` hold its value.  A value is an example if at least
    ``example_owners`` owners or ``example_repositories`` repositories hold it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    every = F.concat(*[_spans(text, k, i) for i, k in enumerate((*KINDS, OPAQUE))])
    found = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.xxhash64(F.col(repository).isNull(), F.col(repository)).alias("repository"),
        F.xxhash64(F.col(owner).isNull(), F.col(owner)).alias("owner"),
        F.array_sort(every).alias("found")), "secret-scan")
    opaque = len(KINDS)
    # A digest in very many documents shrinks before each shuffle: to one row per
    # task, then to one per owner.
    single = found.select("row", "repository", "owner", F.explode("found").alias("span")).select(
        "row", "repository", "owner", "span", F.col("span.digest").alias("digest"))
    holders = (
        single.select("digest", "owner", "repository").distinct()
        .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    is_example = (F.col("owners") >= example_owners) | (F.col("repositories") >= example_repositories)
    is_base = F.col("span.rank") < opaque
    held = F.struct("span.start", "span.rank", "span.end", "owners", "repositories")
    judged = single.join(holders, "digest").groupBy("row").agg(
        F.count(F.when(is_base & ~is_example, 1)).alias("n_live"),
        F.count(F.when(is_base & is_example, 1)).alias("n_example"),
        F.collect_list(F.when(~is_base & ~is_example, F.col("span"))).alias("added"),
        F.array_sort(F.collect_list(F.when(is_base | ~is_example, held))).alias("counts"))
    base = F.filter("found", lambda s: s["rank"] < opaque)

    def is_new(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    added = F.coalesce(F.filter("added", is_new), F.expr(f"cast(array() as {_SPANS})"))
    spans = found.withColumn("base", base).join(judged, "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"), "counts",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_example")])

    def is_reported(count: Column) -> Column:
        return F.exists("spans", lambda s: (s["start"] == count["start"]) & (s["rank"] == count["rank"]))

    reported = F.transform(F.filter("counts", is_reported), lambda c: F.struct(c["owners"], c["repositories"]))
    none = F.expr("cast(array() as array<struct<owners:bigint,repositories:bigint>>)")
    return spans.withColumn("held", F.coalesce(reported, none)).drop("counts")


def span_report(scan: DataFrame) -> DataFrame:
    """Counts, spans as ``kind:start:end`` and a digest of the fixed kinds' spans."""
    def count(kind: Kind) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind.name)).cast("long")

    counts = [count(kind).alias(f"n_{kind.name}") for kind in KINDS]
    return scan.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                       _listed(F.col("spans")).alias("spans"), "n_live", "n_example", "held")
