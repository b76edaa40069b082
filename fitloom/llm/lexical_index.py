"""Ranked lexical search with integer BM25 scores over an inverted index of impact-ordered posting lists.

The index is sharded by document, so building it needs no shuffle and every posting list is bounded by its shard's
size, even for common terms. A search shuffles only the posting lists of the query terms. Each task searches several
shards for a block of queries, finds each shard's top documents by sorted access, and tracks each query's k-th best
score as a threshold for later shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fitloom.llm.joins import salted_join
from fitloom.llm.sorted_access import ImpactLists
from fitloom.llm.texts import (
    lengths_to_offsets,
    byte_class,
    extract_runs,
    map_texts,
    to_byte_buffer,
    mark_run_starts,
    chunk_texts,
    sanitize_text,
)
from fitloom.operators.arrow import group_starts
from fitloom.operators.ordered import with_row_number
from fitloom.operators.partitioning import (
    reliable_checkpoint,
    join_lookup,
    get_shuffle_partitions,
    staged,
)
from fitloom.sources.folders import Folder, Location
from fitloom.sources.stored import StoredTable

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IS_IN_TERM = byte_class(TERM)

# Terms are never empty, so the empty string marks the row that holds a shard's document ids.
DOC_LIST_TERM = ""

SHARD_BYTES = 16 * 2**20

# Target numbers of query terms and postings per search task.
BLOCK_TERMS = 2**17
TASK_POSTINGS = 2**22

POSTING_LIST_SCHEMA = (
    "shard bigint, term string, length int, places array<int>, impacts array<int>"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters k1 and b, with the corpus counts of non-empty ``documents`` and total ``terms``."""

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * log((2 * self.documents + 2) / (2 * doc_freq + 1)))

    def dampings(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length-normalised k1 (the half-saturation term frequency), in thousandths."""
        # Use Python integers because these products can overflow 64 bits.
        length_percents = [
            self.b_percent * length * self.documents // self.terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(length_percents))

    @staticmethod
    def impacts(term_freqs: np.ndarray, dampings: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + dampings)


@dataclass(frozen=True)
class LexicalIndex:
    """A reusable inverted index. ``lists`` holds the posting lists, with one row per shard and term."""

    lists: DataFrame
    scoring: Bm25
    id_column: str

    def save(self, path: Location) -> None:
        """Save the index to a folder, replacing any existing index in a single commit."""
        table = StoredTable(Folder(self.lists.sparkSession, path))
        table.replace(
            self.lists, scoring=asdict(self.scoring), id_column=self.id_column
        )

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> LexicalIndex:
        table = StoredTable(Folder(spark, path))
        return cls(
            table.read(), Bm25(**table.notes["scoring"]), table.notes["id_column"]
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "query_id",
        text: str = "text",
    ) -> DataFrame:
        """Find up to ``k`` top-scoring documents with a positive score for each query.

        Returns the query id, 1-based ``rank``, document id and exact ``score``: the sum of weight times impact over
        the query's distinct terms. Ties are broken by ascending document id, nulls last.

        A query with null text, no terms or no matches produces no rows. Rows with the same id, including null, are
        merged into one query with all their terms. Other columns are ignored, and empty input produces no rows.
        """
        if k < 1:
            raise ValueError("ask for at least one document")
        lowercased = translate(sanitize_text(text), ascii_uppercase, ascii_lowercase)
        term = explode(regexp_extract_all(lowercased, lit(TERM), 0))
        terms = reliable_checkpoint(
            queries.select(
                col(id_column).alias("query_id"), term.alias("term")
            ).distinct()
        )
        doc_freqs = (
            self._lists_of(terms.select("term"))
            .groupBy("term")
            .agg(F.sum("length").alias("holders"))
        )
        terms = salted_join(terms, doc_freqs, "term", "query_id")
        terms = reliable_checkpoint(
            terms.withColumn("weight", self.scoring.weight(col("holders"))).filter(
                "weight > 0"
            )
        )

        task_queries, posting_lists = self._by_task(terms)
        id_type = self.lists.schema["ids"].dataType.elementType
        schema = (
            StructType([terms.schema["query_id"]])
            .add("id", id_type)
            .add("score", "long")
            .toNullable()
        )
        cogrouped = task_queries.groupBy("task").cogroup(posting_lists.groupBy("task"))
        candidates = cogrouped.applyInArrow(
            lambda block, shards: _search_shards(block, shards, k), schema
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), asc_nulls_last("id"))
        )
        top_k = candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
            col("rank") <= k
        )
        return top_k.toDF(id_column, "rank", self.id_column, "score")

    def _by_task(self, terms: DataFrame) -> list[DataFrame]:
        """Partition the weighted queries and their posting lists into one task per query block and shard group."""
        num_blocks = math.ceil(terms.count() / BLOCK_TERMS) or 1
        num_partitions = get_shuffle_partitions(terms.sparkSession)
        terms = terms.withColumn("block", pmod(xxhash64("query_id"), num_blocks))
        posting_counts = (
            terms.dropDuplicates(["block", "term"])
            .groupBy("block")
            .agg(F.sum("holders").alias("n"))
        )
        max_postings = (
            posting_counts.agg(F.max("n")).first()[0] or 0
        ) + self.scoring.documents
        shards = reliable_checkpoint(
            self.lists.filter(col("term") == DOC_LIST_TERM).select("shard")
        )
        num_shard_groups = min(
            max(
                math.ceil(max_postings / TASK_POSTINGS),
                math.ceil(num_partitions / num_blocks),
            ),
            shards.count() or 1,
        )
        shards = with_row_number(shards, [], ["shard"], "share").withColumn(
            "share", col("share") % num_shard_groups
        )

        queries = terms.groupBy("block", "query_id").agg(
            collect_list(struct("term", "weight")).alias("terms")
        )
        queries = queries.withColumn(
            "share", explode(sequence(lit(0), lit(num_shard_groups - 1)))
        )
        required_terms = terms.select(
            "block", explode(array("term", lit(DOC_LIST_TERM))).alias("term")
        )
        posting_lists = join_lookup(
            self._lists_of(required_terms), reliable_checkpoint(shards), ["shard"]
        )
        task_id = (col("block") * num_shard_groups + col("share")).cast("int")
        task_inputs = [
            df.withColumn("task", task_id).drop("block", "share")
            for df in (queries, posting_lists)
        ]
        return [
            df.repartitionById(
                min(num_partitions, num_blocks * num_shard_groups), "task"
            )
            for df in task_inputs
        ]

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        """Look up the posting lists for ``terms``, keeping its other columns.

        Hashing the terms keeps the join key narrow. Extra matches from hash collisions are harmless.
        """
        digest = xxhash64("term")
        term_digests = reliable_checkpoint(
            terms.withColumn("digest", digest).drop("term").distinct()
        )
        return join_lookup(
            self.lists.withColumn("digest", digest), term_digests, ["digest"]
        ).drop("digest")


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    k1_tenths: int = 8,
    b_percent: int = 90,
) -> LexicalIndex:
    """Build an inverted index of all terms in each text, lowercasing ASCII letters only.

    Texts that are null or have no terms don't count as documents. Duplicate rows are indexed separately. Ids pass
    through unchanged and may be null. Other columns are ignored, and empty input produces an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k1 can't be negative, and b lies between 0 and 100 percent")
    corpus = docs.select(col(id_column).alias("id"), sanitize_text(text).alias("text"))
    doc_lengths = corpus.select(map_texts("text", _count_terms, "bigint").alias("n"))
    num_docs, num_terms = doc_lengths.agg(count_if(col("n") > 0), F.sum("n")).first()
    scoring = Bm25(num_docs, num_terms or 0, k1_tenths, b_percent)

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch, end = batch.sort_by("id"), 0
            for texts in chunk_texts(batch["text"], SHARD_BYTES):
                shard, end = shard + 1, end + len(texts)
                yield from _build_posting_lists(
                    shard, batch["id"][end - len(texts) : end], texts, scoring
                )

    schema = StructType.fromDDL(POSTING_LIST_SCHEMA).add(
        "ids", ArrayType(corpus.schema["id"].dataType)
    )
    return LexicalIndex(
        staged(corpus.mapInArrow(index_shards, schema)), scoring, id_column
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    return pa.array(
        np.diff(
            np.flatnonzero(mark_run_starts(IS_IN_TERM[data], offsets)).searchsorted(
                offsets
            )
        )
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms in order, dictionary-encoded, and the number of terms in each text."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_in_term = IS_IN_TERM[data]
    is_term_start = mark_run_starts(is_in_term, offsets)
    doc_lengths = np.diff(np.flatnonzero(is_term_start).searchsorted(offsets))
    return (
        extract_runs(data, is_in_term, is_term_start).dictionary_encode(),
        doc_lengths,
    )


def _build_posting_lists(
    shard: int, ids: pa.Array, texts: pa.Array, scoring: Bm25
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's document id row and posting lists, or nothing if it has no terms."""
    terms, doc_lengths = _extract_terms(texts)
    if not len(terms):
        return
    occurrences = terms.indices.to_numpy() * np.int64(len(texts)) + np.repeat(
        np.arange(len(texts)), doc_lengths
    )
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    term_indices, doc_indices = np.divmod(postings, len(texts))
    impacts = scoring.impacts(term_freqs, scoring.dampings(doc_lengths)[doc_indices])
    order = np.argsort((term_indices << 32) - impacts)

    list_lengths = np.append(0, np.bincount(term_indices)).astype(np.int32)
    offsets = lengths_to_offsets(list_lengths)
    yield pa.record_batch(
        {
            "shard": np.full(len(list_lengths), shard),
            "term": pa.concat_arrays(
                [pa.array([DOC_LIST_TERM]), terms.dictionary.cast(pa.string())]
            ),
            "length": list_lengths,
            "places": pa.ListArray.from_arrays(
                offsets, doc_indices.astype(np.int32)[order]
            ),
            "impacts": pa.ListArray.from_arrays(
                offsets, impacts.astype(np.int32)[order]
            ),
            "ids": pa.ListArray.from_arrays(
                np.append(0, np.full(len(list_lengths), len(ids))), ids
            ),
        }
    )


def _search_shards(queries: pa.Table, posting_lists: pa.Table, k: int) -> pa.Table:
    """Return each shard's top documents per query, pruning those below the k-th best score from earlier shards."""
    query_terms = queries["terms"].combine_chunks()
    terms, weights = query_terms.flatten().flatten()
    weights = weights.to_numpy()
    term_offsets = lengths_to_offsets(query_terms.value_lengths().to_numpy())
    top_scores_by_query = [np.empty(0, np.int64)] * len(queries)
    empty_ids = pa.array([], posting_lists["ids"].type.value_type)
    results = [
        pa.table(
            {
                "query_id": queries["query_id"][:0],
                "id": empty_ids,
                "score": np.empty(0, np.int64),
            }
        )
    ]

    for shard_terms, ids, shard in _iter_shards(posting_lists):
        term_indices = pc.index_in(terms, shard_terms).fill_null(-1).to_numpy()
        matches = []
        for query_idx, (start, end) in enumerate(pairwise(term_offsets)):
            matched_positions = start + np.flatnonzero(term_indices[start:end] >= 0)
            top_scores = top_scores_by_query[query_idx]
            matches.append(
                shard.best(
                    term_indices[matched_positions],
                    weights[matched_positions],
                    k,
                    top_scores[0] if len(top_scores) == k else 1,
                )
            )
            top_scores_by_query[query_idx] = np.sort(
                np.append(top_scores, matches[-1].scores)
            )[-k:]
        doc_indices, scores, _ = zip(*matches)
        query_ids = queries["query_id"].take(
            np.repeat(np.arange(len(queries)), list(map(len, doc_indices)))
        )
        results.append(
            pa.table(
                [
                    query_ids,
                    ids.take(np.concatenate(doc_indices)),
                    np.concatenate(scores),
                ],
                results[0].schema,
            )
        )
    return pa.concat_tables(results)


def _iter_shards(
    posting_lists: pa.Table,
) -> Iterator[tuple[pa.Array, pa.Array, ImpactLists]]:
    """Yield each shard's terms, document ids and posting lists."""
    posting_lists = posting_lists.sort_by("shard")
    for start, end in pairwise(
        [*group_starts(posting_lists, ["shard"]), len(posting_lists)]
    ):
        columns = ("term", "ids", "length", "places", "impacts")
        terms, ids, list_lengths, doc_indices, impacts = (
            posting_lists[name][start:end].combine_chunks() for name in columns
        )
        postings = doc_indices.flatten().to_numpy(), impacts.flatten().to_numpy()
        yield terms, ids.flatten(), ImpactLists(
            lengths_to_offsets(list_lengths.to_numpy()), *postings, len(ids.flatten())
        )
