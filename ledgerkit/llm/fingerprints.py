"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once. The top bits of the hash choose a bin, and every
bin keeps its smallest hash. An empty bin borrows from a filled one that a
fixed random order of the bins picks, so that two texts borrow alike. The
fingerprint keeps the low bits of each bin's value, and likeness is corrected
for low bits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import let, ngram_hashes, read_table, running_totals, small_side, stored, words

SHINGLE = 5  # words
BIN_BITS = 7  # 128 bins
LOW_BITS = 4  # kept of each bin: one hex digit


def fingerprint(text: str) -> Column:
    """The text's fingerprint: one hex digit per bin.

    A text of fewer words than a shingle is one shingle; a null text or one
    without words has the empty fingerprint.
    """
    return let(
        F.transform(words(F.col(text)), lambda w: F.xxhash64(w)),
        lambda hashes: F.when(F.size(hashes) == 0, "").otherwise(let(_bin_minima(hashes), _low_digits)),
    )


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _bin_minima(hashes: Column) -> Column:
    """The smallest shingle hash of each filled bin: the first of its bin in sorted order."""
    shingles = F.when(F.size(hashes) < SHINGLE, F.array(F.xxhash64(hashes))).otherwise(ngram_hashes(hashes, SHINGLE))
    return let(
        F.sort_array(shingles),
        lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))),
    )


def _low_digits(minima: Column) -> Column:
    """Low bits of every bin's value, with empty bins filled."""
    every_bin = F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long"))

    def borrowed(empty: Column) -> Column:
        order = F.transform(minima, lambda x: F.struct(F.xxhash64(empty, _bin(x)).alias("turn"), x.alias("value")))
        return F.array_min(order)["value"]

    def digits(filled: Column) -> Column:
        own = lambda b: F.get(minima, (F.array_position(filled, b) - 1).cast("int"))
        low = lambda b: F.coalesce(own(b), borrowed(b)).bitwiseAND((1 << LOW_BITS) - 1)
        return F.lower(F.array_join(F.transform(every_bin, lambda b: F.hex(low(b))), ""))

    return let(F.transform(minima, lambda x: _bin(x)), digits)


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets; two empty ones are alike."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: F.substr(F.col(a), i, F.lit(1)) == F.substr(F.col(b), i, F.lit(1))))
    chance = 1 / (1 << LOW_BITS)
    estimate = F.greatest((same / F.length(a) - chance) / (1 - chance), F.lit(0.0))
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(estimate)


def following(docs: DataFrame) -> DataFrame:
    """Each distinct (doc_id, text) with the next one in ID order; the first follows the last.

    Columns doc_id, text_hash, n_chars, next_id and next_hash.
    """
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.length("text").alias("n_chars"))
    placed = stored(
        running_totals(stored(keys.distinct(), "document-keys").withColumn("one", F.lit(1)), ["doc_id", "text_hash"], "one"),
        "document-order",
    )
    after = placed.select(
        F.expr("(position + overall - 1) % overall").alias("position"),
        F.col("doc_id").alias("next_id"),
        F.col("text_hash").alias("next_hash"),
    )
    return placed.join(after, "position").select("doc_id", "text_hash", "n_chars", "next_id", "next_hash")


def with_edited_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``edited`` and the next document's key.

    In the edited text the last half of the characters gives way to as many
    from the start of the next document. A null text counts as empty.
    """
    order = small_side(stored(following(docs), "following-documents"))
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    tails = (
        keyed.join(
            order.select(
                F.col("next_id").alias("giver"), F.col("next_hash").alias("giver_hash"), "n_chars",
                F.col("doc_id").alias("taker"), F.col("text_hash").alias("taker_hash"),
            ),
            F.col("doc_id").eqNullSafe(F.col("giver")) & (F.col("text_hash") == F.col("giver_hash")),
        )
        .select("taker", "taker_hash", "giver", "giver_hash", "n_chars", F.expr("left(text, n_chars div 2)").alias("tail"))
        .distinct()
    )
    return keyed.join(
        tails, F.col("doc_id").eqNullSafe(F.col("taker")) & (F.col("text_hash") == F.col("taker_hash"))
    ).select(
        "doc_id", "text", "n_chars", "giver", "giver_hash",
        F.concat(F.expr("left(text, n_chars - n_chars div 2)"), "tail").alias("edited"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and its edited text, and how alike neighbours are."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edited = with_edited_text(docs).withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    prints = edited.select(
        "doc_id", "n_chars", "giver", "giver_hash", "edited_sha256", F.xxhash64("text").alias("text_hash"),
        fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
    )
    prints = stored(prints, "fingerprints")
    of_next = prints.select(
        F.col("doc_id").alias("next_id"), F.col("text_hash").alias("next_hash"), F.col("fingerprint").alias("next_fingerprint")
    ).distinct()
    return prints.join(
        of_next, F.col("giver").eqNullSafe(F.col("next_id")) & (F.col("giver_hash") == F.col("next_hash"))
    ).select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
