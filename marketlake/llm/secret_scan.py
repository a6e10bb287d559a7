"""Credentials in documents, told from widely copied examples by who else in the corpus holds them.

Patterns propose candidates. The hash of each candidate's value is then counted by distinct repositories and owners
over the whole corpus. A value that unrelated owners share is an *example*, one that looks typed in is a
*placeholder*, and what remains is specific to its owner and looks *live*. Only hashes and positions leave the scan,
so no credential is shuffled or stored. All of it is built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from marketlake.llm.batches import document_id, sanitized_text
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A pattern, its group that holds the value, and how short that may be. Base kinds are always reported."""

    name: str
    pattern: str
    value_group: int = 0
    least_length: int = 8
    base: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        base=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", least_length=16, base=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", base=True),
    SecretPattern(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|npm_|AIza)([A-Za-z0-9_-]{20,})",
        1,
    ),
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@]++)@", value_group=1),
    SecretPattern("bearer", r"Bearer\x20+([A-Za-z0-9+/_.~=-]{20,})", value_group=1),
    SecretPattern("key", r"PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,})", value_group=1),
    SecretPattern(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[A-Za-z_-]*+\d)(?=[a-z\d_-]*+[A-Z])(?=[A-Z\d_-]*+[a-z])[\w-]++",
    ),
)

# A value is a copied example from so many owners on, or with two owners from so many repositories on.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10

MIN_DISTINCT_CHARACTERS = 6
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|changeme|placeholder|dummy|your|password|xxxx|123456|abcdef"
)
_SINGLE_CHAR_CLASS_PATTERN = r"^(?:[a-z_.-]++|[A-Z_.-]++|[0-9.]++)$"


def scan_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """For every row: ``doc_id`` and its ``secrets``, by position and then in the order of ``KINDS``.

    Each has its ``kind``, whether that is a ``base`` kind, the ``start`` and excluded ``end`` of the whole match in
    code points, ``n_repositories``, ``n_owners`` and a ``verdict``. Matches of one kind are leftmost and do not
    overlap. Those of a base kind are listed whatever their verdict, and the others only if they are live and do
    not begin inside another match.

    Texts are scanned whole, and a null or empty one has no secrets. A null repository or owner counts as one more,
    unknown one. Repeated rows and rows without an id each get their own result and add no owner. An empty table
    gives no rows.
    """
    holder = [
        coalesce(column.cast("string"), lit("")) for column in (owner, repository)
    ]
    texts = docs.select(document_id(), *holder, sanitized_text()).toDF(
        "doc_id", "owner", "repository", "text"
    )
    matched = texts.withColumns(
        {
            kind.name: regexp_extract_all("text", lit(kind.pattern), 0)
            for kind in SECRET_PATTERNS
        }
    )
    found = concat(
        *(
            _extract_candidates(number, kind)
            for number, kind in enumerate(SECRET_PATTERNS)
        )
    ).alias("found")
    row = monotonically_increasing_id().alias("row")
    scanned = materialize(
        matched.select(row, "doc_id", "owner", "repository", found), "candidates"
    )

    candidates = scanned.select("row", "owner", "repository", inline("found"))
    in_text_order = (
        Window.partitionBy("row", "number")
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = candidates.withColumn(
        "end", F.sum(col("gap") + col("length")).over(in_text_order)
    )
    placed = placed.filter("long_enough").withColumn(
        "start", col("end") - col("length")
    )
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stands_alone = coalesce(F.max("end").over(earlier), lit(0)) <= col("start")
    placed = materialize(placed.withColumn("stands_alone", stands_alone), "candidates")
    judged = lookup(
        placed, _count_owners_and_repositories(placed), "value_hash"
    ).withColumns(
        {
            "kind": lit([kind.name for kind in SECRET_PATTERNS])[col("number")],
            "base": lit([kind.base for kind in SECRET_PATTERNS])[col("number")],
            "verdict": _classify_secret(),
        }
    )

    secret = struct(
        "start",
        "number",
        "end",
        "kind",
        "base",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    in_order = transform(
        array_sort(collect_list(secret)), lambda one: one.dropFields("number")
    )
    is_reported = col("base") | (col("stands_alone") & (col("verdict") == "live"))
    listed = judged.filter(is_reported).groupBy("row").agg(in_order.alias("secrets"))
    return scanned.join(listed, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _extract_candidates(number: int, kind: SecretPattern) -> Column:
    """Every match with the length of the gap before it, from which a running sum gives the positions."""

    def candidate(pair: Column, nth: Column) -> Column:
        match = pair[kind.name]
        value = regexp_extract(match, kind.pattern, kind.value_group)
        return struct(
            lit(number).alias("number"),
            nth.alias("nth"),
            length(pair["gap"]).alias("gap"),
            length(match).alias("length"),
            (length(value) >= kind.least_length).alias("long_enough"),
            unhex(sha2(value, 256)).alias("value_hash"),
            _looks_generated(value).alias("looks_generated"),
        )

    gaps = F.slice(split("text", kind.pattern), 1, size(kind.name)).alias("gap")
    return when(
        size(kind.name) > 0, transform(arrays_zip(kind.name, gaps), candidate)
    ).otherwise(array())


def _looks_generated(value: Column) -> Column:
    varied = size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    return (
        varied
        & ~value.rlike(_SINGLE_CHAR_CLASS_PATTERN)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Counted in steps that each combine before their shuffle, so a value in every document is no hot key."""
    repositories = candidates.select("value_hash", "owner", "repository").distinct()
    owners = repositories.groupBy("value_hash", "owner").count()
    return owners.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def _classify_secret() -> Column:
    owners = col("n_owners")
    copied = (owners >= EXAMPLE_OWNERS) | (
        (owners > 1) & (col("n_repositories") >= EXAMPLE_REPOSITORIES)
    )
    return (
        when(copied, "example")
        .when(col("looks_generated"), "live")
        .otherwise("placeholder")
    )
