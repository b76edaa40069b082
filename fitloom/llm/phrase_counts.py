"""Exact counts of all phrases (n-grams) of one to three words, using HAT-tries that spill sorted runs.

Each task builds one trie per language with task-local word ids, so no global vocabulary is collected. When a trie
fills up, it is spilled into runs partitioned by two-word prefix, which keeps each prefix's subtree together. Runs
are sorted lexicographically and dictionary-encoded. Each partition merges its runs and keeps the frequent phrases.

The number of partitions per language scales with its text size. Hot prefixes would cause partition skew, so their
phrases are partitioned by the third word as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, octet_length, pmod, xxhash64

from fitloom.llm.hat_trie import (
    DEPTH,
    HASH_MULTIPLIER,
    ID_BITS,
    TrieNode,
    pack_keys,
    unpack_keys,
)
from fitloom.llm.texts import (
    lengths_to_offsets,
    byte_class,
    from_byte_buffer,
    extract_runs,
    to_byte_buffer,
    mark_run_starts,
    chunk_texts,
)
from fitloom.operators.arrow import group_starts
from fitloom.operators.partitioning import (
    reliable_checkpoint,
    join_lookup,
    get_shuffle_partitions,
    staged,
)

# Phrases never span these characters; spaces and tabs only separate words within a phrase.
PHRASE_DELIMITERS = r".,;:!?\x0A-\x0D"
IS_PHRASE_DELIMITER = byte_class(f"[{PHRASE_DELIMITERS}]")
IS_IN_WORD = byte_class(rf"[^{PHRASE_DELIMITERS}\x20\x09]")

# Pads shorter phrases. It has id 0 and sorts before all other words.
PADDING_WORD = ""

# Words per trie insert batch, and the number of phrases per task above which tries are spilled (about 70 MB).
WORDS_AT_ONCE = 2**19
SPILL_ENTRIES = 2**21

# Maximum phrases per run, small enough for the run's word indices to fit in 16 bits.
RUN_ENTRIES = 2**14

# Target input text size per partition, and the number of newly buffered phrases that triggers a merge.
PARTITION_BYTES = 4 * 2**20
MERGE_ENTRIES = 2**21

# Maximum number of hot prefixes, and the approximate sample size used to find them. Sampling doesn't affect counts.
MAX_HOT_PREFIXES = 4096
PREFIX_SAMPLE_BYTES = 4 * 2**20

RUN_SCHEMA = "lang string, partition bigint, words string, paths binary, counts binary"


def count_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """Count phrases per language and return each ``phrase`` whose ``count`` is at least ``min_count``.

    The input needs non-null ``lang`` and ``text`` columns. A phrase has ``length`` words, lowercased and joined by
    spaces. Each language also has rows of length 0, whose counts sum to its total word count.
    """
    sizes = reliable_checkpoint(
        texts.groupBy(xxhash64("lang").alias("code")).agg(
            F.sum(octet_length("text")).alias("n")
        )
    )
    hot_prefixes = _find_hot_prefixes(texts, sizes.agg(F.sum("n")).first()[0] or 1)
    partition_counts = sizes.select(
        "code", (floor(col("n") / PARTITION_BYTES) + 1).alias("partitions")
    )

    def spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _PhraseCounter] = {}
        for batch in _split_by_language(batches):
            lang = batch["lang"][0].as_py()
            n_partitions = batch["partitions"][0].as_py()
            for words, paths in _longest_phrases(batch["text"]):
                counter = counters.setdefault(lang, _PhraseCounter(lang, n_partitions))
                counter.add(words, paths)
                if counter.is_full:
                    yield from counters.pop(lang).spill(hot_prefixes)
                while (
                    sum(len(lang_counter.trie) for lang_counter in counters.values())
                    > SPILL_ENTRIES
                ):
                    yield from counters.pop(
                        max(counters, key=lambda name: len(counters[name].trie))
                    ).spill(hot_prefixes)
        for counter in counters.values():
            yield from counter.spill(hot_prefixes)

    def merge_runs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[_PhraseCounts] = []
        for batch in batches:
            if sum(len(part.counts) for part in buffered[1:]) > MERGE_ENTRIES:
                buffered = [_merged(buffered)]
            buffered.append(_PhraseCounts.from_runs(batch))
        yield _merged(buffered).frequent(key[0], min_count)

    joined = join_lookup(
        texts.withColumn("code", xxhash64("lang")), partition_counts, ["code"]
    ).drop("code")
    # Partitions are evenly sized, so assign them to tasks round-robin; hashing would overload some tasks.
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    target_id = (pmod(xxhash64("lang"), n_tasks) + col("partition")).cast("int")
    runs = (
        joined.mapInArrow(spill_runs, RUN_SCHEMA)
        .withColumn("partition", target_id)
        .repartitionById(n_tasks, "partition")
    )
    schema = "lang string, phrase string, length int, count bigint"
    return staged(runs.groupBy("lang", "partition").applyInArrow(merge_runs, schema))


def _split_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("lang")
        for start, end in pairwise([*group_starts(batch, ["lang"]), len(batch)]):
            yield batch[start:end]


def _longest_phrases(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each chunk's vocabulary and the longest phrase starting at each word, as [DEPTH, phrases] word indices."""
    for chunk in chunk_texts(texts):
        data, offsets = to_byte_buffer(pc.ascii_lower(chunk))
        is_in_word = IS_IN_WORD[data]
        is_word_start = mark_run_starts(is_in_word, offsets)
        words = extract_runs(data, is_in_word, is_word_start)
        continues_phrase = np.ones(len(words) + DEPTH, bool)
        for boundaries in (offsets, np.flatnonzero(IS_PHRASE_DELIMITER[data])):
            continues_phrase[np.flatnonzero(is_word_start).searchsorted(boundaries)] = (
                False
            )

        for start in range(0, len(words), WORDS_AT_ONCE):
            count = min(WORDS_AT_ONCE, len(words) - start)
            encoded = words[start : start + count + DEPTH - 1].dictionary_encode()
            indices = np.pad(encoded.indices.to_numpy() + 1, (0, DEPTH))
            paths = np.stack([indices[level : level + count] for level in range(DEPTH)])
            for level in range(1, DEPTH):
                paths[level:] *= continues_phrase[start + level : start + level + count]
            yield pa.concat_arrays(
                [pa.array([PADDING_WORD], words.type), encoded.dictionary]
            ), paths


def _word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.view(pa.large_binary()).to_pylist()),
        np.uint64,
        len(words),
    )


def _extend_prefix_hashes(prefixes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each prefix hash by one word. Unlike word ids, these hashes are consistent across tasks."""
    return prefixes * HASH_MULTIPLIER + word_hashes


def _prefix_hashes(word_hashes: np.ndarray, hot_prefixes: pa.Array) -> np.ndarray:
    """Return each phrase's partition key: a hash of its first two words, plus the third if the prefix is hot."""
    prefixes = _extend_prefix_hashes(*word_hashes[:2])
    hot_indices = np.flatnonzero(pc.is_in(prefixes, hot_prefixes))
    prefixes[hot_indices] = _extend_prefix_hashes(
        prefixes[hot_indices], word_hashes[2, hot_indices]
    )
    return prefixes


def _find_hot_prefixes(texts: DataFrame, total_bytes: int) -> pa.Array:
    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, paths in (
            chunk for batch in batches for chunk in _longest_phrases(batch["text"])
        ):
            prefixes, counts = np.unique(
                _extend_prefix_hashes(*_word_hashes(words)[paths[:2, paths[2] > 0]]),
                return_counts=True,
            )
            yield pa.record_batch({"prefix": prefixes.view(np.int64), "n": counts})

    sample = texts.select("text").sample(
        min(1.0, PREFIX_SAMPLE_BYTES / total_bytes), seed=0
    )
    counts = (
        sample.mapInArrow(count_prefixes, "prefix bigint, n bigint")
        .groupBy("prefix")
        .agg(F.sum("n").alias("n"))
    )
    hot_prefixes = (
        counts.filter("n > 2").orderBy(desc("n"), "prefix").limit(MAX_HOT_PREFIXES)
    )
    return pa.array([row.prefix for row in hot_prefixes.collect()], pa.int64()).view(
        pa.uint64()
    )


def _sort_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Sort distinct words in byte order and return them with a mapping from old to new indices."""
    order = pc.sort_indices(words).to_numpy()
    new_indices = np.empty(len(words), np.int32)
    new_indices[order] = np.arange(len(words))
    return words.take(order), new_indices


class _PhraseCounter:
    """Task-local phrase counter for one language, holding a trie and its vocabulary."""

    def __init__(self, lang: str, n_partitions: int):
        self.lang, self.partitions = lang, n_partitions
        self.trie = TrieNode()
        self.words = pa.array([PADDING_WORD], pa.large_string())
        self.words_seen = 0

    @property
    def is_full(self) -> bool:
        """Whether adding more words could overflow a word id or a count."""
        return len(self.words) > 2 ** (ID_BITS - 1) or self.words_seen > 2**30

    def add(self, words: pa.Array, paths: np.ndarray) -> None:
        """Count each phrase and its prefixes."""
        ids = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        unseen = np.flatnonzero(ids < 0)
        ids[unseen] = len(self.words) + np.arange(len(unseen))
        self.words = pa.concat_arrays([self.words, words.take(unseen)])
        self.words_seen += paths.shape[1]

        keys = pack_keys(ids[paths])
        suffix_bits = ID_BITS * np.arange(DEPTH)[::-1]
        prefix_keys = [
            keys[last_words > 0] >> bits << bits
            for last_words, bits in zip(paths, suffix_bits)
        ]
        self.trie.add(*np.unique(np.concatenate(prefix_keys), return_counts=True))

    def spill(self, hot_prefixes: pa.Array) -> Iterator[pa.RecordBatch]:
        """Flush the trie as sorted runs in ``RUN_SCHEMA`` format."""
        (keys, counts), self.trie = self.trie.entries(), TrieNode()
        words, new_indices = _sort_vocabulary(self.words)
        hashes = _word_hashes(self.words)
        partition_ids = np.empty(len(keys), np.min_scalar_type(self.partitions))
        chunks = [
            slice(start, start + RUN_ENTRIES)
            for start in range(0, len(keys), RUN_ENTRIES)
        ]
        for chunk in chunks:
            paths = unpack_keys(keys[chunk])
            partition_ids[chunk] = (
                _prefix_hashes(hashes[paths], hot_prefixes) % self.partitions
            )
            keys[chunk] = pack_keys(new_indices[paths])
        order = keys.argsort()
        order = order[partition_ids[order].argsort(kind="stable")]
        for rows in (order[chunk] for chunk in chunks):
            yield _PhraseCounts(words, unpack_keys(keys[rows]), counts[rows]).as_runs(
                self.lang, partition_ids[rows]
            )


@dataclass(frozen=True)
class _PhraseCounts:
    """Phrases and their counts. ``paths`` is a [DEPTH, phrases] array of indices into ``words``."""

    words: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    def as_runs(self, lang: str, partition_ids: np.ndarray) -> pa.RecordBatch:
        """Serialise each run of consecutive phrases with the same partition id as one row."""
        unique_partitions, lengths = np.unique(partition_ids, return_counts=True)
        run_ids = np.repeat(np.arange(len(unique_partitions)), lengths)
        offsets = lengths_to_offsets(lengths)
        # Dictionary codes are assigned in order of first appearance, so each run's words get consecutive codes.
        encoded = pa.array(
            (run_ids << ID_BITS | self.paths).T.ravel()
        ).dictionary_encode()
        word_run_ids, word_indices = np.divmod(
            encoded.dictionary.to_numpy(), 2**ID_BITS
        )
        word_offsets = word_run_ids.searchsorted(np.arange(len(unique_partitions) + 1))
        paths = (
            encoded.indices.to_numpy().reshape(-1, DEPTH) - word_offsets[run_ids, None]
        )
        words = pa.ListArray.from_arrays(
            word_offsets, self.words.take(word_indices).cast(pa.string())
        )
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(unique_partitions)),
                "partition": unique_partitions.astype(np.int64),
                "words": pc.binary_join(words, " "),
                "paths": from_byte_buffer(
                    paths.astype("<u2").ravel(), 2 * DEPTH * offsets
                ).cast(pa.binary()),
                "counts": from_byte_buffer(self.counts.astype("<i4"), 4 * offsets).cast(
                    pa.binary()
                ),
            }
        )

    @classmethod
    def from_runs(cls, runs: pa.RecordBatch) -> _PhraseCounts:
        """Deserialise a batch of runs and concatenate their phrases."""
        words = pc.split_pattern(runs["words"].cast(pa.large_string()), " ")
        (paths, _), (counts, offsets) = (
            to_byte_buffer(runs[name].cast(pa.large_binary()))
            for name in ("paths", "counts")
        )
        word_offsets = np.repeat(words.offsets.to_numpy()[:-1], np.diff(offsets) // 4)
        return cls(
            words.values,
            paths.view("<u2").reshape(-1, DEPTH).T + word_offsets,
            counts.view("<i4"),
        )

    def frequent(self, lang: pa.Scalar, min_count: int) -> pa.RecordBatch:
        """Return phrases with at least ``min_count`` occurrences, plus an empty phrase with the total unigram count."""
        selected = np.flatnonzero(self.counts >= min_count)
        is_word = pc.not_equal(self.words, PADDING_WORD).to_numpy(zero_copy_only=False)
        words = [
            self.words.take(indices).cast(pa.string())
            for indices in self.paths[:, selected]
        ]
        phrases = pc.ascii_rtrim(pc.binary_join_element_wise(*words, " "), " ")
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(selected) + 1),
                "phrase": pa.concat_arrays([phrases, pa.array([PADDING_WORD])]),
                "length": np.append(
                    is_word[self.paths[:, selected]].sum(axis=0), 0
                ).astype(np.int32),
                "count": np.append(
                    self.counts[selected], self.counts[~is_word[self.paths[1]]].sum()
                ),
            }
        )


def _merged(parts: Sequence[_PhraseCounts]) -> _PhraseCounts:
    """Merge sorted runs into one, summing the counts of identical phrases.

    Reindexing the words in byte order keeps every run sorted, so the stable sort can detect and merge the runs.
    """
    encoded = pa.concat_arrays([part.words for part in parts]).dictionary_encode()
    words, new_indices = _sort_vocabulary(encoded.dictionary)
    index_maps = np.split(
        new_indices[encoded.indices.to_numpy()],
        np.cumsum([len(part.words) for part in parts]),
    )
    paths = np.concatenate(
        [index_map[part.paths] for index_map, part in zip(index_maps, parts)], axis=1
    )

    order = np.arange(paths.shape[1])
    prefixes = paths[0].astype(np.int64)
    for next_words in paths[1:]:
        keys = prefixes * len(words) + next_words[order]
        merge_order = keys.argsort(kind="stable")
        is_group_start = np.diff(keys[merge_order], prepend=-1) > 0
        order = order[merge_order]
        prefixes = np.cumsum(is_group_start)
    starts = np.flatnonzero(is_group_start)
    counts = np.concatenate([part.counts for part in parts])[order]
    return _PhraseCounts(
        words, paths[:, order[starts]], np.add.reduceat(counts, starts, dtype=np.int64)
    )
