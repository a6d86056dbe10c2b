"""Mix document sources to target weights, with DataFrame functions only.

Each source's documents are laid end to end in a fixed order and cut into blocks of equal length.
A source's target gives its number of slots in the mix. Every slot falls into a random output
shard, so the shards' source counts are multinomial while each source's total is exact. Slot numbers
are mapped to block numbers by a pseudorandom permutation of the source's blocks, one for each pass
over the source: a block is used again only when all blocks have been used. Blocks and documents
then meet by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.graphs import stored

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space after it, and the first one also with what is before it.
SPACED_WORD = r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
ROUNDS = 16
SLOTS_AT_ONCE = 10_000


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """The place of x in a keyed permutation of 0..n-1, for any n (the swap-or-not shuffle)."""
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *key), n) - at, n)
        return F.when(F.pmod(F.xxhash64(turn, F.greatest(at, other), n, *key), F.lit(2)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_PASSES) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has a row per source with ``source`` and ``source_size``. Sources in code point order,
    null last, get the weights in turn and split ``share`` times all words by them. A target stops at
    ``most`` times its source's size; what is over goes to the other sources by weight. With T words
    in all, targets are weight times the level at which they sum to T, cut at their limits. That level
    is the largest of (T - limits of the k sources reached first) / weights of the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    whole = Window.partitionBy()
    rows = (sizes.withColumn("source_no", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("limit", F.col("source_size") * F.lit(most)))
    reached = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    rest = F.sum("weight").over(reached.rowsBetween(0, Window.unboundedFollowing))
    full = F.coalesce(F.sum("limit").over(reached.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("source_size").over(whole) * F.lit(min(share, most))
    rows = rows.withColumn("level", (total - full) / rest)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(whole))
    return rows.select("source", "source_no", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def laid_out(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Give each row (row_id, source, size) its source's columns and its first word's place in the source.

    Two levels of running sums, each over about the square root of all rows, keep a source that
    holds most rows from being summed by one task.
    """
    buckets = max(1, round(rows.count() ** 0.5))
    rows = rows.join(targets, rows.source.eqNullSafe(targets.source)).drop(targets.source)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.orderBy("bucket").partitionBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("n")).select(
        "source_no", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size", "row_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(sums, ["source_no", "bucket"])
            .withColumn("start", F.col("start") + F.col("bucket_start")).drop("bucket", "bucket_start"))


def draw_slots(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
               shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """One row per slot of the mix: source_no, shard, pass_no, block_no and the words taken of that block."""
    target, size = F.round("target").cast("long"), F.col("source_size")
    blocks = F.ceil(size / block_words)
    passes, rest = F.floor(target / size), target % size
    slots = passes * blocks + F.ceil(rest / block_words)
    plan = targets.where((target > 0) & (size > 0)).select(
        "source_no", size.alias("source_size"), blocks.alias("blocks"), slots.alias("slots"),
        (slots - 1).alias("last_slot"), F.when(rest % block_words > 0, rest % block_words).alias("last_words"),
        F.greatest(F.lit(1), F.ceil(F.sum(slots).over(Window.partitionBy()) / shard_blocks)).alias("shards"))
    parts = plan.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_slot"), F.lit(SLOTS_AT_ONCE)))
                        .alias("from"))
    # A number of partitions of its own: the few rows here become many.
    parts = parts.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "from")
    each = parts.select("*", F.explode(F.sequence(
        "from", F.least(F.col("last_slot"), F.col("from") + SLOTS_AT_ONCE - 1))).alias("slot"))
    pass_no = F.floor(F.col("slot") / F.col("blocks"))
    drawn = each.withColumn("pass_no", pass_no).withColumn(
        "block_no", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("pass_no")))
    held = F.least(F.lit(block_words), F.col("source_size") - F.col("block_no") * block_words)
    cut = (F.col("slot") == F.col("last_slot")) & F.col("last_words").isNotNull()
    return drawn.select(
        "source_no", F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("shards")).alias("shard"), "pass_no",
        "block_no", F.when(cut, F.least(held, "last_words")).otherwise(held).alias("words"))


def taken_parts(places: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The parts of documents in the mix: row_id, shard, pass_no, first word (from 0) and number of words."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = places.where("size > 0").select("row_id", "source_no", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), last)).alias("block_no"))
    begin = F.greatest(F.col("start"), F.col("block_no") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block_no") * block_words + F.col("words"))
    # Spark takes a table of numbered rows for as small as its seed and would send it whole to every task.
    return cut.join(slots.hint("merge"), ["source_no", "block_no"]).where(end > begin).select(
        "row_id", "shard", "pass_no", (begin - F.col("start")).alias("first"), (end - begin).alias("n"))


def _numbered(docs: DataFrame, columns: list[str], source: str, text: str, id_column: str) -> DataFrame:
    """Documents with a row number and their size, stored so that the numbers hold in later jobs."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_column).alias("doc_id"),
                              F.col(source).cast("string").alias("source"), size.alias("size"), *columns), "mixing")


def _plan(rows: DataFrame, seed: int, weights, share: float) -> tuple[DataFrame, DataFrame]:
    rows = rows.select("row_id", "doc_id", "source", "size")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share), "mixing")
    places = stored(laid_out(rows, targets), "mixing")
    return places, taken_parts(places, draw_slots(targets, seed))


def mix_report(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
               source: str = "source", text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, its size, source_size, its source's target and the words taken.

    Sizes count words; texts that are null or have no words count 0 and are never taken. Documents
    without a source form one of their own. Repeated rows are documents of their own.
    """
    places, parts = _plan(_numbered(docs, [], source, text, id_column), seed, weights, share)
    taken = parts.groupBy("row_id").agg(F.sum("n").alias("taken"))
    return places.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def unbroken_runs(parts: DataFrame) -> DataFrame:
    """Join parts that follow each other in a document, pass and shard: row_id and its ``runs`` in the mix."""
    own = ["row_id", "pass_no", "shard"]
    before = Window.partitionBy(own).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # The words left out before a part are the same for all parts of a run.
    left_out = F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))
    runs = parts.repartition("row_id").withColumn("left_out", left_out).groupBy(*own, "left_out").agg(
        F.min("first").alias("first"), F.sum("n").alias("n"))
    return runs.groupBy("row_id").agg(F.collect_list(F.struct("shard", "pass_no", "first", "n")).alias("runs"))


def mix_documents(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  source: str = "source", text: str = "text", id_column: str = "doc_id", shard: str = "shard") -> DataFrame:
    """The mix itself: the columns of ``docs`` and the output shard, one row per unbroken run of words.

    A run is what one pass puts into one shard of a document without a gap, cut from the text with its
    white space; the runs of a whole pass, in order, make up the text. Each shard lies in one
    partition, its rows together and shuffled. Documents that the mix does not reach, and texts without
    words, are absent.
    """
    name, others = "__row", [c for c in docs.columns if c not in (text, shard)]
    rows = _numbered(docs, [F.struct(*[F.col(f"`{c}`") for c in [*others, text]]).alias(name)], source, text, id_column)
    _, parts = _plan(rows, seed, weights, share)
    # The words are bound once for each document, not found again for each run.
    words = F.array(F.regexp_extract_all(F.col(f"{name}.`{text}`"), F.lit(SPACED_WORD), F.lit(0)))
    cut = F.transform(words, lambda w: F.transform("runs", lambda r: F.struct(
        r["shard"].alias("shard"), F.xxhash64(F.lit(seed), "doc_id", r["pass_no"], r["first"]).alias("turn"),
        F.array_join(F.slice(w, (r["first"] + 1).cast("int"), r["n"].cast("int")), "").alias("text"))))[0]
    # Other columns leave the row first, so that the whole text is not repeated for each run.
    mixed = rows.join(unbroken_runs(parts), "row_id").select(
        *[F.col(f"{name}.`{c}`").alias(f"{name}_{i}") for i, c in enumerate(others)], cut.alias("runs"))
    dealt = mixed.withColumn("run", F.explode("runs")).drop("runs").select("*", "run.*").drop("run")
    place = {c: f"{name}_{i}" for i, c in enumerate(others)} | {text: "text"}
    return dealt.repartition("shard").sortWithinPartitions("shard", "turn").select(
        *[F.col(place[c]).alias(c) for c in docs.columns if c in place], F.col("shard").alias(shard))
