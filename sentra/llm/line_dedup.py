"""Near-equal lines across documents, with SQL functions only.

Minwise hashes of character shingles give every distinct line a signature.
Lines that agree on any band of it are compared by the exact Jaccard
similarity of all their character shingles, and a distributed union-find joins
the similar ones, so that one line of each group can stay. Lines that very many
others agree with first meet a few of these; whatever then is in different groups
is compared pair by pair. A digest of each line's shingles first rules out pairs
that differ too much, so that few texts are cut into shingles again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentra.llm.components import connected_components
from sentra.llm.store import saved

#: Bands of two minwise hashes. Of lines with 0.75 of their signature shingles
#: in common, ten bands miss fewer than three in a thousand.
BANDS = 10
#: Hashes that lines of a bucket share: first those of a band, then more for crowded buckets.
WIDTHS = (2, 3, 4, 6, 9, 13)
#: Words of 64 bits in the digest of a line. More of them rule out more pairs; none that is similar is ever lost.
DIGEST = 24
#: Lines of a crowded bucket that one task compares with all others of the bucket.
BLOCK = 1024
#: Characters of a shingle in the exact comparison.
SHINGLE = 5
#: Signature shingles begin where words do and are longer, so that ordinary
#: word pairs do not bring unrelated lines together.
SIGNATURE_SHINGLE = 16
#: So many characters after a space, short shingles begin at every character, for
#: text written without spaces. Where they begin depends on the characters before only.
UNSPACED, UNSPACED_SHINGLE = 12, 8

_INSIDE_RUNS = rf"(?<=[^ ]{{{UNSPACED}}})(?=([^ ].{{0,{UNSPACED_SHINGLE - 1}}}))"


def _salts() -> list[int]:
    """Constants whose leading bits differ most: multiples of the golden ratio in 32 bits."""
    return [(n * 0x9E3779B9 & 0xFFFFFFFF) - (1 << 31) for n in range(1, 2 * BANDS + 1)]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its document, number from 0 and a hash of its characters."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("key", F.xxhash64("line"))


def _signatures(lines: DataFrame) -> DataFrame:
    """Minwise hashes of every distinct line, as the columns ``m0``, ``m1`` and so on.

    A minwise hash is the least hash XOR salt: the shingle nearest to the salt,
    another one for each salt. As plain minima over rows they are compiled code
    and combine before the shuffle; repeats of a line change nothing.
    """
    words = lines.select("key", F.split("line", " ").alias("words")).select(
        "key", "words", F.posexplode_outer("words").alias("at", "word")).where("word <> ''")
    onward = words.select("key", F.length("word").alias("size"), F.concat_ws(" ", "word", *(
        F.get("words", F.col("at") + n) for n in range(1, SIGNATURE_SHINGLE // 2))).alias("text"))
    start = F.array(F.left("text", F.lit(SIGNATURE_SHINGLE)))
    inside = F.regexp_extract_all(F.left("text", F.col("size") + (UNSPACED_SHINGLE - 1)), F.lit(_INSIDE_RUNS), F.lit(1))
    cut = F.when(F.col("size") > UNSPACED, F.concat(start, inside)).otherwise(start)
    hashed = onward.select("key", F.explode(cut).alias("shingle")).select("key", F.hash("shingle").alias("hash"))
    return hashed.groupBy("key").agg(*(
        F.min(F.col("hash").bitwiseXOR(F.lit(salt))).alias(f"m{i}") for i, salt in enumerate(_salts())))


def _bands(signatures: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """The buckets of every line: one for each band and number of hashes."""
    return signatures.select("key", F.explode(F.array(*(
        F.xxhash64(F.lit(i), *(f"m{(2 * i + n) % (2 * BANDS)}" for n in range(width)))
        for width in widths for i in range(BANDS)))).alias("band"))


def _candidates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of lines that share a band, and the crowded buckets, whose lines have not all met.

    Each line meets the least and the greatest of its bucket, which are all
    pairs of up to three lines; the third line is what remains of the XOR of
    all, so only lines of larger buckets are looked up again. These, as a common
    phrase or many versions of one line make them, meet again in buckets of more
    hashes, where only closer lines remain together.
    """
    bands = _bands(signatures, WIDTHS[:1])
    buckets = saved(bands.groupBy("band").agg(
        F.min("key").alias("least"), F.max("key").alias("greatest"), F.bit_xor("key").alias("all"),
        F.count("*").alias("size")).where("size > 1"), "line-buckets")
    third = F.col("all").bitwiseXOR(F.col("least")).bitwiseXOR(F.col("greatest"))
    three = buckets.where("size = 3").select("least", third.alias("third"), "greatest")
    crowded = saved(bands.join(buckets.where("size > 3").select("band", "least", "greatest"), "band"), "crowded-lines")
    pairs = buckets.select(F.col("least").alias("a"), F.col("greatest").alias("b")).union(
        three.select("least", "third")).union(three.select("third", "greatest"))

    again = saved(_bands(signatures.join(crowded.select("key").distinct(), "key", "left_semi"), WIDTHS[1:]), "narrow-buckets")
    ends = again.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("greatest")).where("least < greatest")
    for met in (crowded, again.join(ends, "band")):
        pairs = pairs.union(met.select(F.explode(F.array(
            F.struct(F.col("least").alias("a"), F.col("key").alias("b")),
            F.struct(F.col("key").alias("a"), F.col("greatest").alias("b")))).alias("pair")).select("pair.*"))
    return pairs.where("a < b").distinct(), crowded.select("band", "key")


def _digests(texts: DataFrame) -> DataFrame:
    """A bit for every shingle of a line, in the columns ``d0``, ``d1`` and so on, and the most shingles it can have."""
    characters = texts.select("key", F.greatest(F.length("line").cast("long") - (SHINGLE - 1), F.lit(1)).alias("most"),
                              F.split("line", "").alias("all")).select(
        "key", "most", "all", F.posexplode_outer("all").alias("at", "character")).where("at < most")
    hashed = characters.select("key", "most", F.xxhash64(
        "character", *(F.get("all", F.col("at") + n) for n in range(1, SHINGLE))).alias("hash"))
    placed = hashed.select("key", "most", F.pmod("hash", F.lit(DIGEST)).cast("int").alias("place"),
                           F.expr("shiftleft(1L, int(shiftright(hash, 32) & 63))").alias("bit"))
    return placed.groupBy("key").agg(F.max("most").alias("most"), *(
        F.bit_or(F.when(F.col("place") == i, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"d{i}") for i in range(DIGEST)))


def _apart() -> Column:
    """The bits that are in one of two digests only. Each stands for a shingle that is in one line only."""
    return sum(F.bit_count(F.col(f"d{i}").bitwiseXOR(F.col(f"other_d{i}"))) for i in range(DIGEST))


def _may_overlap(percent: int) -> Column:
    """False only for lines whose shared shingles are surely less than ``percent`` of their union."""
    return _apart() * (100 + percent) <= (F.col("most") + F.col("other_most")) * (100 - percent)


def _other(digests: DataFrame) -> DataFrame:
    return digests.select(*(F.col(c).alias(f"other_{c}") for c in digests.columns))


def _across_groups(buckets: DataFrame, digests: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs of lines that share a crowded bucket, but no group, and may be alike.

    A bucket is dealt to tasks in blocks, each of which meets the whole bucket.
    """
    placed = saved(buckets.join(roots, F.col("key") == F.col("node"), "left").select(
        "band", "key", F.coalesce("root", "key").alias("group")), "line-groups")
    mixed = placed.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("greatest"),
                                       F.ceil(F.count("*") / BLOCK).alias("blocks")).where("least < greatest")
    rows = placed.join(mixed.select("band", "blocks"), "band").join(digests, "key")
    left = rows.withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).drop("blocks")
    right = _other(rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))
    return left.join(right, (F.col("band") == F.col("other_band")) & (F.col("block") == F.col("other_block")) & (
        F.col("key") < F.col("other_key")) & (F.col("group") != F.col("other_group")) & _may_overlap(percent)).select(
        F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()


def _unjoined(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose lines are in different groups."""
    group = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    return pairs.join(group("a"), "a", "left").join(group("b"), "b", "left").where(
        F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _shingles(line: Column) -> Column:
    """The shingles at every character: five rows of shingles, each begun one character later."""
    rows = (F.regexp_extract_all(F.substr(line, F.lit(first)), F.lit(f"(?s).{{{SHINGLE}}}"), F.lit(0)) for first in range(1, SHINGLE + 1))
    return F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(F.concat(*rows))


def _overlapping(a: Column, b: Column, percent: int) -> Column:
    """Whether shared shingles are ``percent`` of the union; each line is cut once, as the lambda's argument."""
    hashes = lambda line: F.transform(_shingles(line), lambda shingle: F.xxhash64(shingle))
    sets = F.array(F.struct(hashes(a).alias("a"), hashes(b).alias("b")))
    return F.exists(sets, lambda s: F.size(F.array_intersect(s.a, s.b)) * 100 >= F.size(F.array_union(s.a, s.b)) * percent)


def _alike(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shared shingles are ``percent`` of their union."""
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
    return both.where(_overlapping(F.col("line_a"), F.col("line_b"), percent)).select("a", "b")


def group_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every line of every document, with its group of near-equal lines.

    ``docs`` needs ``doc_id`` and ``text``. Returns doc_id, line_no (from 0),
    ``component`` (a number that equal and near-equal lines share) and
    ``kept``, true for the first line of a group by doc_id and line_no. Lines
    are alike if their five-character shingles overlap by ``percent`` of their
    union; shorter lines only if equal. Blank lines are in no group and stay.
    Null texts have no lines. Rows that repeat a doc_id and a text keep the
    same lines.
    """
    lines = _lines(docs)
    written = lines.where(F.trim("line") != "")
    signatures = saved(_signatures(written), "line-signatures")
    pairs, buckets = _candidates(signatures)
    pairs = saved(pairs, "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = saved(written.join(wanted, "key", "left_semi").select("key", "line").dropDuplicates(["key"]), "line-texts")
    digests = saved(_digests(texts), "line-digests")
    close = saved(pairs.join(digests, F.col("a") == F.col("key")).join(_other(digests), F.col("b") == F.col("other_key")).where(
        _may_overlap(percent)).select("a", "b", _apart().alias("apart")), "close-pairs")
    nearest = close.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("near")).select("near.a", "b")
    roots = connected_components(_alike(nearest, texts, percent))
    roots = connected_components(roots.union(_alike(_unjoined(close, roots), texts, percent)))
    missed = saved(_across_groups(buckets, digests, roots, percent), "line-pairs")
    if not missed.isEmpty():
        roots = connected_components(roots.union(_alike(missed, texts, percent)))

    placed = lines.select("doc_id", "line_no", F.when(F.trim("line") != "", F.col("key")).alias("key")).join(
        roots, F.col("key") == F.col("node"), "left").select("doc_id", "line_no", F.coalesce("root", "key").alias("component"))
    first = placed.where("component is not null").groupBy("component").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("size")).where("size > 1")
    return placed.join(first.select("component", "first"), "component", "left").select(
        "doc_id", "line_no", "component",
        F.coalesce(F.struct("doc_id", "line_no").eqNullSafe(F.col("first")) | F.col("first").isNull(), F.lit(True)).alias("kept"))


def document_lines(spark, data_dir: str) -> DataFrame:
    """Near-equal lines of all documents."""
    return group_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
