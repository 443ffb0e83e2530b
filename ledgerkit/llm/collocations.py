"""Phrases whose words keep company more often than chance, found by dynamic itemset counting.

The corpus is cut into shards that are scanned in a cycle, and one scan counts
phrases of all lengths side by side. A phrase is counted as soon as both
phrases that it holds without its last and without its first word have reached
the least count, from the next shard on and for one full cycle, so that its
count is exact. The scans end when every phrase has had its cycle.

What the scans need to know is a table of fixed size: for each hash bucket, the
scan from which phrases in it count as frequent. Phrases that share a bucket may
be counted in vain, which costs time but changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.buckets import read_buckets, write_buckets
from ..sources.workspace import scratch_path
from .common import read_table, stored

LEAST = 100  # occurrences of a phrase
LONGEST = 5  # words of a phrase
MOST = 2000  # phrases reported of each language
SHARDS = 4  # of one cycle
BUCKET_BITS = 24  # the table of frequent buckets takes 16 MB
NEVER = 255  # in that table: not frequent so far
TOKENS_AT_ONCE = 1 << 19
TOKENS_STORED = 1 << 15  # in one row, or up to the next stop
BYTES_AT_ONCE = 1 << 22  # of texts, but for a single longer one
SPELL_TURNS = 16
STOP = "\n"
WORD_COUNTS = "lang string, word string, key long, n long"
PHRASE_COUNTS = "key long, n long"
SIZE_BITS = 3  # the last bits of a phrase's key tell its number of words


def mixed(x: np.ndarray) -> np.ndarray:
    """The same 64-bit values with their bits spread evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The texts' words and stops: codes, what each code stands for, and the first place of each text.

    A-Z count as a-z. A stop stands where a piece of text ends; blanks leave
    empty words, which count as nothing.
    """
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.replace_substring_regex(texts, r"[.,;:!?\x0A-\x0D]+", f" {STOP} ")
    lists = pc.split_pattern(pc.replace_substring(texts, "\t", " "), " ")
    coded = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy()
    return coded.indices.to_numpy(), coded.dictionary, starts - starts[0]


def word_keys(words: np.ndarray, lang: str) -> np.ndarray:
    """64-bit keys of words of one language; never 0."""
    return mixed(pd.util.hash_array(words, categorize=False) ^ mixed(pd.util.hash_array(np.array([lang], object)))) | np.uint64(1)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    langs = batch.column("lang")
    for lang in pc.unique(langs):
        texts = batch.column("text").filter(pc.equal(langs, lang))
        parts = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
        for part in np.unique(parts):
            yield lang.as_py(), texts.filter(pa.array(parts == part))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in _by_language(batch):
            codes, words, _ = split_words(texts)
            names = words.to_numpy(zero_copy_only=False)
            counts = np.bincount(codes, minlength=len(names)).astype(np.int64)
            real = (names != "") & (names != STOP)
            if real.any():
                rows = [pa.array([lang] * int(real.sum())), pa.array(names[real], pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(word_keys(names[real], lang).view(np.int64)), pa.array(counts[real])], ["lang", "word", "key", "n"]
                )


def _packed(known: np.ndarray) -> bytes:
    """The table as tasks get it: few buckets are frequent, so that it shrinks to little more than those."""
    return zlib.compress(known.tobytes(), 1)


def _unpacked(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), np.uint8)


def _place_type(found: np.ndarray) -> type:
    return np.uint16 if len(found) <= 1 << 16 else np.uint32


def _encode(table: bytes):
    """Texts as runs of word keys; 0 stands for a stop and for any run of words that are too rare.

    A run is stored as bytes: its distinct keys, and packed for each word the place of its key among them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _unpacked(table)
        for batch in batches:
            for lang, texts in _by_language(batch):
                codes, words, starts = split_words(texts)
                names = words.to_numpy(zero_copy_only=False)
                if not len(codes):
                    continue
                keys = word_keys(names, lang)
                keys[(names == STOP) | (known[bucket_of(keys)] == NEVER)] = 0
                tokens = keys[codes]
                blank = (names == "")[codes]
                tokens = np.insert(tokens[~blank], (np.cumsum(~blank) - ~blank)[starts[:-1]], np.uint64(0))  # texts end, too
                kept = np.ones(len(tokens), bool)
                kept[1:] = (tokens[1:] != 0) | (tokens[:-1] != 0)
                tokens = tokens[kept]
                # Cut only where no phrase can go on.
                gaps = np.flatnonzero(tokens == 0)
                cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(0, len(tokens), TOKENS_STORED), "right") - 1])
                runs = [np.unique(run, return_inverse=True) for run in np.split(tokens, cuts[1:])]
                shard = pa.array((np.arange(len(runs)) % SHARDS).astype(np.int32))
                distinct = pa.array([found.tobytes() for found, _ in runs], pa.binary())
                places = pa.array([zlib.compress(at.astype(_place_type(found)), 1) for found, at in runs], pa.binary())
                yield pa.RecordBatch.from_arrays([shard, distinct, places], ["shard", "keys", "places"])

    return encode


def started_phrases(tokens: np.ndarray, known: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the places of the phrases worth counting, their keys, and the scan from which they count."""
    keys = tokens
    since = np.where(tokens == 0, NEVER, known[bucket_of(tokens)])
    for size in range(2, longest + 1):
        if len(tokens) < size:
            return
        keys = mixed(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[size - 1 :])
        keys = keys >> np.uint64(SIZE_BITS) << np.uint64(SIZE_BITS) | np.uint64(size)
        since = np.maximum(since[:-1], since[1:])
        places = np.flatnonzero(since != NEVER)
        yield size, places, keys[places], since[places]
        # A bucket may count as frequent before the phrase itself could be counted.
        since = np.maximum(since, known[bucket_of(keys)])


def _token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Many stored runs at once; each begins with 0, so that no phrase runs on into the next one."""
    for batch in batches:
        runs, size = [], 0
        for distinct, places in zip(batch.column("keys"), batch.column("places")):
            found = np.frombuffer(distinct.as_buffer(), np.uint64)
            runs.append(found[np.frombuffer(zlib.decompress(places.as_buffer()), _place_type(found))])
            size += len(runs[-1])
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(runs)
                runs, size = [], 0
        if runs:
            yield np.concatenate(runs)


def _scan(table: bytes, scan: int, longest: int):
    """Counts the phrases whose cycle takes in this scan."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _unpacked(table)
        for tokens in _token_runs(batches):
            for _, _, keys, since in started_phrases(tokens, known, longest):
                found, counts = np.unique(keys[(since <= scan) & (scan < since.astype(int) + SHARDS)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])

    return count


def _spell(table: bytes, wanted: bytes, longest: int, turns: int):
    """The words' keys of phrases in wanted buckets; each run of tokens spells one in ``turns`` of them."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, asked = _unpacked(table), _unpacked(wanted) != NEVER
        for run, tokens in enumerate(_token_runs(batches), TaskContext.get().partitionId()):
            for size, places, keys, _ in started_phrases(tokens, known, longest):
                mine = asked[bucket_of(keys)] & ((keys >> np.uint64(SIZE_BITS)) % np.uint64(turns) == run % turns)
                found, first = np.unique(keys[mine], return_index=True)
                words = tokens[places[mine][first][:, None] + np.arange(size)]
                offsets = pa.array(np.arange(len(words) + 1, dtype=np.int32) * size)
                lists = pa.ListArray.from_arrays(offsets, pa.array(words.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), lists], ["key", "words"])

    return spell


def _spelled(found: DataFrame, tokens: DataFrame, known: np.ndarray, longest: int) -> DataFrame:
    """``found`` with the words' keys of each phrase.

    Frequent phrases turn up all over the corpus, so the runs of tokens first
    share them out; only what its run did not hold is then looked for everywhere.
    """
    parts, missing = [], found
    for turns in (SPELL_TURNS, 1):
        wanted = np.full_like(known, NEVER)
        _mark(wanted, missing, 0)
        words = tokens.mapInArrow(_spell(_packed(known), _packed(wanted), longest, turns), "key long, words array<long>")
        parts.append(stored(missing.join(words.dropDuplicates(["key"]), "key"), "spelled-phrases"))
        missing = missing.join(parts[-1], "key", "left_anti")
    return parts[0].unionByName(parts[1])


def _mark(known: np.ndarray, keys: DataFrame, scan: int) -> bool:
    """Enters the keys' buckets that are new in ``known`` as frequent from ``scan`` on; whether there are any.

    They come as bitmaps of fixed size, however many keys there are.
    """
    place = F.shiftrightunsigned("key", 64 - BUCKET_BITS) + 1  # Spark's bitmaps start from 1
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    new = False
    for row in bits.collect():
        places = np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")) + (row["part"] - 1) * 32768
        places = places[known[places] == NEVER]
        known[places] = scan
        new |= len(places) > 0
    return new


class _ScanCounts:
    """How often each scan met each phrase, in hash buckets, so that scans are added up without shuffling them again."""

    def __init__(self, spark: SparkSession, least: int):
        self.spark, self.least = spark, least
        self.path = scratch_path(spark, "phrase-counts")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.scans: list[str] = []

    def add(self, counts: DataFrame) -> None:
        self.scans.append(f"scan-{len(self.scans)}")
        write_buckets(_summed(counts), f"{self.path}/{self.scans[-1]}", self.buckets, ["key"])

    def reached(self, first: int = 0) -> DataFrame:
        """The phrases that the scans from ``first`` on met ``least`` times or more."""
        schema = T.StructType.fromDDL(PHRASE_COUNTS)
        counts = read_buckets(self.spark, self.path, self.scans[first:], schema, self.buckets, ["key"])
        # Whoever has the least count in all has its share of it in one scan at least.
        likely = counts.where(F.col("n") * SHARDS >= self.least).select("key")
        return _summed(counts.join(likely.hint("shuffle_hash"), "key", "left_semi")).where(F.col("n") >= self.least)


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All words (``lang, word, key, n``) and the phrases found ``least`` times or more (``words, a``).

    ``docs`` has ``lang`` and ``text``; ``words`` holds the words' keys.
    """
    words = stored(docs.mapInArrow(_count_words, WORD_COUNTS).groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    known = np.full(1 << BUCKET_BITS, NEVER, np.uint8)
    _mark(known, words.where(F.col("n") >= least), 0)
    tokens = stored(docs.mapInArrow(_encode(_packed(known)), "shard int, keys binary, places binary"), "word-keys")

    counts = _ScanCounts(docs.sparkSession, least)
    scan = last_new = 0
    while scan < last_new + SHARDS:
        part = tokens.where(F.col("shard") == scan % SHARDS).select("keys", "places")
        counts.add(part.mapInArrow(_scan(_packed(known), scan, longest), PHRASE_COUNTS))
        scan += 1
        # A phrase is counted in consecutive scans, so these hold all that is known of it.
        reached = counts.reached(max(0, scan - SHARDS))
        if _mark(known, reached.where(F.col("key").bitwiseAND((1 << SIZE_BITS) - 1) < longest), scan):
            last_new = scan
    found = stored(counts.reached(), "frequent-phrase-keys")
    spelled = _spelled(found, tokens.select("keys", "places"), known, longest)
    return words, spelled.select("words", F.col("n").alias("a"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _without_covered(phrases: DataFrame) -> DataFrame:
    """Phrases that no longer one covers in all their occurrences.

    Whatever covers a phrase holds one that is a single word longer and covers it, too.
    """
    size = F.size("words")
    longer = phrases.where(size > 2)
    shorter = [F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)]
    covering = longer.select(F.explode(F.array(*shorter)).alias("words"), "a").distinct()
    return phrases.join(covering, ["words", "a"], "left_anti")


def _score(a: str, n: str, left: str, right: str) -> Column:
    exact = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    return F.expr(f"(1000 * {exact(a)} * {exact(n)}) div ({exact(left)} * {exact(right)})")


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, most: int = MOST) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs and ``n`` the language's number of
    words. The score compares ``a`` with what its two parts ``l`` and ``r``
    would give by chance, at the cut where that is least. Phrases never run
    over punctuation or line ends. A phrase that occurs only within one longer
    phrase is left out. A null language is ``und``; null and empty texts hold
    no words, and repeated rows count each time. Words and phrases are told
    apart by keys of about 64 bits.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words, phrases = count_phrases(texts, least, longest)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(words.where(F.col("n") >= least), "frequent-words")
    parts = phrases.select(F.col("words").alias("part"), F.col("a").alias("f")).unionByName(
        frequent.select(F.array("key").alias("part"), F.col("n").alias("f"))
    )
    cut = (
        _without_covered(phrases)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .withColumn("left", F.expr("slice(words, 1, k)"))
        .withColumn("right", F.expr("slice(words, k + 1, size(words))"))
        .join(parts.select(F.col("part").alias("left"), F.col("f").alias("l")), "left")
        .join(parts.select(F.col("part").alias("right"), F.col("f").alias("r")), "right")
        .join(frequent.select("lang", F.col("key").alias("first")), F.col("first") == F.col("words")[0])
        .join(sizes, "lang")
        .withColumn("score", _score("a", "n", "l", "r"))
    )
    scored = cut.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    scored = scored.select("lang", "words", "a", "n", "best.score", "best.l", "best.r")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = stored(scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= most).drop("place"), "top-phrases")
    spelled = (
        top.select("words", F.posexplode("words").alias("at", "key"))
        .join(frequent.select("key", "word"), "key")
        .groupBy("words")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("words", F.array_join("spelled.word", " ").alias("phrase"))
    )
    last = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = top.join(spelled, "words").withColumn("rank", last.cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_collocations(read_table(spark, folder, "documents").select("lang", "text"))
