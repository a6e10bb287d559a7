"""License notice detection, using MinHash LSH over text windows and verification by shingle containment.

Templates are split into chunks of at most ``STRIDE`` shingles. Documents are split into sliding windows of twice that
length, starting every ``STRIDE`` words, so each chunk of a notice falls entirely within some window. A window that
shares a MinHash band with a chunk makes that chunk's template a candidate at that position. Candidates are verified
by an exact count of the template's shingles in the surrounding text.

Shingles that appear in no template are filtered out first. This can only increase a window's similarity to the chunk
it contains, and it avoids banding and shuffling ordinary text. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    element_at,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.llm.batches import document_id, sanitized_text
from marketlake.operators.joins import join_on, lookup
from marketlake.workspace import materialize

SHINGLE_WORDS = 3
STRIDE = 8
NUM_MINHASHES = 210
BAND_ROWS = (1, 2, 3)

MIN_CONTAINMENT = 0.8
MAX_MISS_PROBABILITY = 1e-4

_WORD = r"[a-z0-9\x{C0}-\x{1FFF}\x{3040}-\x{D7FF}]+"


def scan_licenses(
    docs: DataFrame, templates: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Return ``doc_id`` and ``notices`` for each row. A notice has a ``license``, ``containment`` and word range.

    Rows of ``templates`` need a ``license`` and a ``text`` of at least three words, or they never match. Case and
    punctuation are ignored. Each license is reported once, using its best match, with ties going to the earliest. A
    match is suppressed by a higher-containment match of another license at the same position, as happens with the
    headers of two versions of a license.

    Texts are scanned in full; null or empty text has no notices. Rows with the same id, including null, are treated
    as one document and all receive its result. Empty input returns no rows.
    """
    valid_templates = (
        templates.dropna(subset=["license", "text"])
        .select("license", "text")
        .distinct()
    )
    valid_templates = valid_templates.withColumn(
        "template", xxhash64("license", "text")
    )
    template_shingles = materialize(
        _shingles(valid_templates, "template", "license"), "templates"
    )
    vocabulary = materialize(
        template_shingles.select("shingle").distinct(), "vocabulary"
    )
    hits = materialize(
        lookup(_shingles(docs, document_id()), vocabulary, "shingle", "left_semi"),
        "hits",
    )
    candidates = materialize(
        _find_lsh_candidates(hits, template_shingles, min_containment), "proposals"
    )

    matches = _verify_candidates(candidates, hits, template_shingles).filter(
        col("containment") >= min_containment
    )
    best_match = F.min(
        struct(
            -col("containment"),
            "first_word",
            -col("end_word"),
            "containment",
            "end_word",
        )
    )
    per_license = matches.groupBy("doc_id", "license").agg(best_match.alias("best"))
    notice = struct("license", "best.containment", "best.first_word", "best.end_word")
    per_document = per_license.groupBy("doc_id").agg(
        array_sort(collect_list(notice)).alias("notices")
    )
    notices = F.filter(
        "notices",
        lambda current: ~exists("notices", lambda other: _supersedes(other, current)),
    )
    joined = join_on(
        docs.select(document_id()), per_document, ["doc_id"], "left", match_nulls=True
    )
    return joined.select("doc_id", coalesce(notices, array()).alias("notices"))


def miss_probability(chunk_size: int, band_rows: int, containment: float) -> float:
    """Return the worst-case probability that no band collides for a window with the given containment of a chunk."""
    min_overlap = max(containment * chunk_size, 1)
    min_similarity = min_overlap / (2 * STRIDE + chunk_size - min_overlap)
    return (1 - min_similarity**band_rows) ** (NUM_MINHASHES // band_rows)


def choose_band_rows(chunk_size: int, containment: float) -> int:
    """Return the largest (most selective) band size that keeps a chunk within ``MAX_MISS_PROBABILITY``."""
    return max(
        rows
        for rows in BAND_ROWS
        if miss_probability(chunk_size, rows, containment) <= MAX_MISS_PROBABILITY
    )


def _shingles(texts: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return one row per ``shingle``, with the indices of its first ``word`` and its stride-sized ``block``."""
    words = texts.select(
        *passthrough_cols,
        regexp_extract_all(lower(sanitized_text()), lit(_WORD), 0).alias("words")
    )
    num_shingles = greatest(F.size("words") - SHINGLE_WORDS + 1, lit(0))
    ngrams = arrays_zip(
        *(F.slice("words", offset + 1, num_shingles) for offset in range(SHINGLE_WORDS))
    )
    col_names = words.columns[:-1]
    return words.select(*col_names, posexplode(ngrams).alias("word", "run")).select(
        *col_names,
        "word",
        floor(col("word") / STRIDE).alias("block"),
        xxhash64("run").alias("shingle")
    )


def _find_lsh_candidates(
    hits: DataFrame, template_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Return the document-template pairs that share a band, with the template's approximate start block."""
    band_sizes = [
        choose_band_rows(size, min_containment) for size in range(1, STRIDE + 1)
    ]
    chunks = _add_minhash_signature(
        template_shingles.withColumnRenamed("block", "chunk"), "template", "chunk"
    )
    band_size = element_at(lit(band_sizes), F.size("shingles"))
    chunk_bands = coalesce(
        *(when(band_size == rows, _band_hashes(rows)) for rows in set(band_sizes))
    )
    index = materialize(
        chunks.select("template", "chunk", explode(chunk_bands).alias("band")), "bands"
    )

    # Windows are small but compute-heavy, so set the partition count explicitly instead of deriving it from data size.
    windows = hits.withColumn("window", explode(array(col("block") - 1, "block")))
    windows = windows.repartition(
        int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "doc_id",
        "window",
    )
    all_bands = concat(*(_band_hashes(rows) for rows in set(band_sizes)))
    probes = _add_minhash_signature(windows, "doc_id", "window").select(
        "doc_id", "window", explode(all_bands).alias("band")
    )
    collisions = lookup(probes, index, "band")
    return collisions.select(
        "doc_id", "template", (col("window") - col("chunk")).alias("anchor")
    ).distinct()


def _add_minhash_signature(shingles: DataFrame, *keys: str) -> DataFrame:
    def minhash(seed: Column) -> Column:
        return array_min(transform("shingles", lambda shingle: xxhash64(seed, shingle)))

    shingle_sets = shingles.groupBy(*keys).agg(collect_set("shingle").alias("shingles"))
    return shingle_sets.withColumn(
        "signature", transform(sequence(lit(1), lit(NUM_MINHASHES)), minhash)
    )


def _band_hashes(band_rows: int) -> Column:
    starts = sequence(lit(1), lit(NUM_MINHASHES - band_rows + 1), lit(band_rows))
    return transform(
        starts, lambda start: F.hash(F.slice("signature", start, band_rows))
    )


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, template_shingles: DataFrame
) -> DataFrame:
    """Compute the fraction of each candidate's template shingles found at its position, with a two-block margin."""
    template_sizes = template_shingles.groupBy("template", "license").agg(
        count_distinct("shingle").alias("shingles"), F.max("block").alias("last_block")
    )
    block_range = sequence(col("anchor") - 2, col("anchor") + col("last_block") + 3)
    candidate_blocks = lookup(candidates, template_sizes, "template").withColumn(
        "block", explode(block_range)
    )
    nearby_hits = join_on(
        candidate_blocks, hits.distinct(), ["doc_id", "block"], match_nulls=True
    )
    matched = lookup(
        nearby_hits,
        template_shingles.select("template", "shingle"),
        ["template", "shingle"],
        "left_semi",
    )
    return matched.groupBy("doc_id", "license", "template", "anchor", "shingles").agg(
        (count_distinct("shingle") / col("shingles")).alias("containment"),
        F.min("word").alias("first_word"),
        (F.max("word") + SHINGLE_WORDS).alias("end_word"),
    )


def _supersedes(other: Column, current: Column) -> Column:
    overlap = least(other.end_word, current.end_word) - greatest(
        other.first_word, current.first_word
    )
    return (other.containment > current.containment) & (
        2 * overlap > current.end_word - current.first_word
    )
