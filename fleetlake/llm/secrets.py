"""Finding secrets in documents, and telling live ones from copied examples.

Three patterns find the candidates: assignments to password-like names,
access keys and long hexadecimal strings.  Whether a candidate is a live
credential cannot be seen in one text.  Across a corpus it can: an example
key from some manual is pasted into many repositories, often of many owners,
while a real key stays with the few that leaked it.  The values are therefore
hashed and counted by distinct repository and owner.  Where documents name no
repository, each distinct text of an owner stands for one.

The same count finds keys that no pattern names: a long token of mixed case
and digits that is in few places is reported too, a widely copied one is not.

Everything here is DataFrame expressions.  Positions come from splitting the
text at the pattern: the lengths of the parts between matches and of the
matches themselves add up to each match's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table, unused_name

#: kind: (pattern, least length of the value, group that holds the value), in the order of ties.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]{16,}", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
#: A token that could be a key of any make: long, with both cases and digits.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}"
#: Values used by more owners than this are copied examples,
MOST_OWNERS = 2
#: and so are those in more repositories, even of one owner.
MOST_REPOSITORIES = 10

_SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


def _matches(text: Column, kind: str, rank: int, pattern: str, least: int, group: int) -> Column:
    """Array of spans of ``pattern`` in ``text``, in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        value = F.regexp_extract(pair["found"], pattern, group) if group else pair["found"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), value.alias("value"))
        kept = F.when(F.length(value) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    spans = F.aggregate(pairs, start.cast(f"struct<at:bigint,spans:array<{_SPAN}>>"),
                        lambda state, pair: step(state, pair).cast(f"struct<at:bigint,spans:array<{_SPAN}>>"),
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def candidate_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``base`` (spans of the three patterns, by start and
    then kind) and ``opaque`` (key-like tokens outside those spans)."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = [_matches(whole, kind, rank, *rule) for rank, (kind, rule) in enumerate(KINDS.items())]
    tokens = _matches(whole, "opaque", len(KINDS), OPAQUE, 24, 0)
    return (documents.withColumn("base", F.array_sort(F.concat(*found)))
            .withColumn("opaque", F.filter(tokens, lambda t: (
                t["value"].rlike("[0-9]") & t["value"].rlike("[a-z]") & t["value"].rlike("[A-Z]")
                & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))))


def ownership(candidates: DataFrame, owner: str, repository: str) -> DataFrame:
    """Distinct repositories and owners per hashed value.

    Copies of a value within one repository collapse before the shuffle, so a
    key pasted a million times costs one row per repository and map task.
    """
    return (candidates.select("value_hash", F.col(owner).alias("owner"), F.col(repository).alias("repository"))
            .distinct()
            .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value_hash").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def find_secrets(documents: DataFrame, owner: str = "source", repository: str = "text",
                 most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """One row per document: doc_id, text_hash, ``base`` spans, ``added`` spans
    (key-like tokens that are live) and ``live`` (hashes of the values that at
    most ``most_owners`` owners use, in at most ``most_repositories`` repositories).

    A null text is empty and has no spans; null owners count as one owner.
    Repeated rows each give a row.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "secrets")
    narrow = documents.select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                              F.xxhash64(F.col(repository).cast("string")).alias("repository"))

    def hashed(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"),
            F.xxhash64(s["value"]).alias("value_hash"))).alias(spans)

    spans = scratch.write(
        candidate_spans(narrow).select("doc_id", "owner", "repository", F.xxhash64("text").alias("text_hash"),
                                       hashed("base"), hashed("opaque")), "spans")

    some = F.size("base") + F.size("opaque") > 0
    candidates = spans.where(some).select(
        "text_hash", "owner", "repository",
        F.explode(F.concat("base", "opaque")["value_hash"]).alias("value_hash"))
    owned = ownership(candidates, "owner", "repository").where(
        (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    live = (candidates.select("text_hash", "value_hash").distinct().join(owned, "value_hash")
            .groupBy("text_hash").agg(F.collect_set("value_hash").alias("live")))
    nothing = F.array().cast("array<bigint>")
    judged = spans.where(some).join(live, "text_hash", "left").withColumn("live", F.coalesce("live", nothing))
    return (judged.unionByName(spans.where(~some).withColumn("live", nothing))
            .select("doc_id", "text_hash", "base",
                    F.filter("opaque", lambda s: F.array_contains("live", s["value_hash"])).alias("added"), "live"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every found secret replaced by ``mark``, and n_chars, where
    there is such a column, following.

    Pattern matches are replaced whoever owns them, since a key that leaked
    widely is still a key; key-like tokens only where few places have them.
    All rows and columns stay, and only texts with candidates are shuffled.
    """
    text_hash, place = unused_name(documents, "text_hash"), unused_name(documents, "spans")
    spans = (find_secrets(documents)
             .select(F.col("text_hash").alias(text_hash), F.array_sort(F.concat("base", "added")).alias(place))
             .where(F.size(place) > 0).dropDuplicates([text_hash]))

    def cut(state: Column, span: Column) -> Column:
        """Copy the text up to the span, then the mark; overlapping spans share one mark."""
        gap = F.substr("text", state["at"] + 1, span["start"].cast("int") - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"].cast("int")).alias("at"), text.alias("text"))

    clean = F.aggregate(place, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda state: F.concat(state["text"], F.substr("text", state["at"] + 1)))
    suspect = F.coalesce(F.col("text").rlike("|".join([*(rule[0] for rule in KINDS.values()), OPAQUE])), F.lit(False))
    redacted = (documents.where(suspect).withColumn(text_hash, F.xxhash64("text")).join(spans, text_hash, "left")
                .withColumn("text", F.when(F.col(place).isNull(), F.col("text")).otherwise(clean)))
    if "n_chars" in documents.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return documents.where(~suspect).unionByName(redacted.select(documents.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern
    spans, and all spans.  ``n_live`` counts values that few owners and repositories have."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("live").cast("bigint").alias("n_live"))
