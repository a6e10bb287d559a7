"""Detect benchmark contamination with an Aho-Corasick automaton in a single scan of each document.

Text is normalized by splitting it into words, lowercasing A-Z, and joining and padding with single spaces. A word is
a run of ASCII letters, digits and non-ASCII characters. The automaton indexes every word n-gram of every benchmark
item, and matches are mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from marketlake.llm.batches import (
    apply_in_blocks,
    document_id,
    select_per_document,
    sanitized_text,
)
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

WINDOW_WORDS = 10

# Benchmark text size per automaton, which also bounds the data sent to each task. The automaton uses about 400 times
# as much memory. Larger benchmarks are split into shards of about this size, each requiring a scan of the corpus.
AUTOMATON_TEXT_BYTES = 1 << 20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    value if _WORD.match(chr(value)) else ord(" ") for value in range(256)
).lower()

_SPAN = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "item_ids": pa.list_(pa.string()), "spans": pa.list_(_SPAN)}
)


class _BenchmarkScanner:
    """Scan texts for benchmark n-grams. The items are serialized to each task, which builds the automaton lazily."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = items
        self.window = window
        self.automaton = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.automaton is None:
            self.automaton = self._build()
        return pa.array(
            [self._scan(text) for text in texts.cast(pa.binary()).to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    def _build(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self.items:
            words = _normalize_words(text.encode())
            for start in range(max(len(words) - self.window + 1, 1) if words else 0):
                item_ids_by_pattern[
                    _join_and_pad(words[start : start + self.window])
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, frozenset(item_ids)))
        automaton.make_automaton()
        return automaton

    def _scan(self, text: bytes) -> tuple:
        words = _normalize_words(text)
        normalized = _join_and_pad(words)
        matches = []
        matched_id_sets = set()
        end_word = 0
        prev_end_index = 0
        for end_index, (length, item_ids) in (
            self.automaton.iter(normalized) if len(self.automaton) else ()
        ):
            end_word += normalized.count(" ", prev_end_index, end_index)
            prev_end_index = end_index
            matches.append((end_word - length, end_word))
            matched_id_sets.add(item_ids)

        word_spans = (
            [word.span() for word in _WORD.finditer(text.decode())] if matches else []
        )
        spans = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in _merge_intervals(matches)
        ]
        return len(words), sorted(frozenset().union(*matched_id_sets)), spans


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, sorted matching ``item_ids``, ``spans`` and ``n_hit`` (words matched).

    The benchmark must have ``item_id`` and the columns in ``text_cols``, such as a question and an answer. A benchmark
    text shorter than ``window`` words is a single n-gram, and one with no words matches nothing. Spans are maximal
    runs of matched words, given as end-exclusive word indices and code point offsets into the original text.

    A null or empty document has no words. Each row is scanned in full and independently, so results for duplicate
    rows and null IDs depend only on their text. Items that share an ID count as one item, and a null item ID becomes
    an empty string. An empty benchmark produces no matches.
    """
    shards = _split_benchmark(benchmark, text_cols, automaton_text_bytes)
    overlap = (
        select_per_document(docs, _scan_column(shards[0], window))
        if len(shards) == 1
        else _scan_in_parts(docs, shards, window)
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return overlap.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop rows with any ``benchmark_overlap`` match, preserving all columns and without shuffling the corpus."""
    for index, shard in enumerate(
        _split_benchmark(benchmark, text_cols, automaton_text_bytes)
    ):
        docs = (materialize(docs, "clean") if index else docs).filter(
            size(_scan_column(shard, window).spans) == 0
        )
    return docs


def _split_benchmark(
    benchmark: DataFrame, text_cols: Sequence[str], shard_bytes: int
) -> list[DataFrame]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(
        item_id, explode(array(*text_cols)).alias("text")
    ).withColumn("text", sanitized_text())
    items = items.distinct()
    n_shards = (
        items.agg(F.sum(octet_length(concat("item_id", "text")))).first()[0] or 0
    ) // shard_bytes + 1
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard)
        for shard in range(n_shards)
    ]


def _scan_column(items: DataFrame, window: int) -> Column:
    return apply_in_blocks(
        _BenchmarkScanner([tuple(item) for item in items.collect()], window),
        sanitized_text(),
        _SCAN_RESULT_TYPE,
    )


def _scan_in_parts(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    keyed_docs = docs.select(
        document_id(), xxhash64(sanitized_text()).alias("text_hash"), "text"
    )
    scans = [
        materialize(
            keyed_docs.select(
                *join_keys, _scan_column(shard, window).alias("found")
            ).select(*join_keys, "found.*"),
            "overlap",
        )
        for shard in shards
    ]
    matches = reduce(DataFrame.union, scans).filter(size("spans") > 0).distinct()
    overlap = matches.groupBy(*join_keys).agg(
        *(flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans"))
    )
    return lookup(
        scans[0].select(*join_keys, "n_words"),
        overlap,
        join_keys,
        "left",
        match_nulls=True,
    ).select(
        "doc_id",
        "n_words",
        array_sort(array_distinct(coalesce("item_ids", array()))).alias("item_ids"),
        apply_in_blocks(
            _merge_spans, coalesce("spans", array()), pa.list_(_SPAN)
        ).alias("spans"),
    )


def _merge_spans(lists: pa.Array) -> pa.Array:
    def merge_document_spans(spans: list[dict]) -> list[tuple]:
        start_offsets = {span["first_word"]: span["start"] for span in spans}
        end_offsets = {span["end_word"]: span["end"] for span in spans}
        merged = _merge_intervals(
            (span["first_word"], span["end_word"]) for span in spans
        )
        return [
            (start, end, start_offsets[start], end_offsets[end])
            for start, end in merged
        ]

    return pa.array(
        [merge_document_spans(spans) for spans in lists.to_pylist()], pa.list_(_SPAN)
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
