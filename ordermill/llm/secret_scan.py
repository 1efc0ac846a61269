"""Detect credentials and use ownership counts to distinguish live secrets from widely copied examples.

A tutorial key appears in many repositories across many owners, whereas a leaked key is usually limited to one
owner. Each candidate is therefore hashed, and each hash is counted across the corpus. This step shuffles only
hashes and offsets, never plaintext secrets. The module uses only built-in Spark SQL functions.

Null or empty text has no secrets, and long text is scanned in full. Duplicate rows and rows with a null id each
get the result for their own text, and null sources count as a single unknown owner. Spans with the same start are
ordered by end and kind. Other columns are ignored, or passed through by redaction. Empty input returns no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ordermill.llm.corpus import ROW_KEY, pack_documents, row_key_columns, sanitize_text
from ordermill.operators.frames import explode_records
from ordermill.operators.lookup import equi_join, lookup
from ordermill.scratch import materialize


@dataclass(frozen=True)
class SecretKind:
    """A detection rule made of a ``value`` regex and an optional ``lead`` prefix regex.

    Matches are leftmost and non-overlapping. Each matched value is then validated against the ``accept`` regex.
    """

    name: str
    value: str
    lead: str = ""
    accept: str = ""

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.value})"


# Known credential formats.
KNOWN_SECRET_KINDS = (
    SecretKind(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        value="[A-Za-z0-9+/_.=-]+",
        accept=".{12}",
    ),
    SecretKind("access", "AKIA[A-Z0-9]{14,}"),
    SecretKind("hex", "[0-9a-f]{16,}"),
)
# Any long token with mixed case and digits. The format alone is inconclusive, so detection relies on ownership counts.
OPAQUE_SECRET_KIND = SecretKind(
    "opaque",
    lead="(?<![A-Za-z0-9_+-])",
    value="[A-Za-z0-9_+-]{24,}",
    accept=r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
)
SECRET_KINDS = (*KNOWN_SECRET_KINDS, OPAQUE_SECRET_KIND)

# Keywords and repeated-character runs that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = r"(?i)example|placeholder|change_?me|your[_-]|(.)\1{7}"


@dataclass(frozen=True)
class OwnershipConfig:
    """The source column, and the minimum owner and repository counts for classifying a value as an example.

    ``column`` holds ``owner/repository``. A name without a slash is both the owner and the repository, and nulls
    count as a single unknown owner.
    """

    column: str = "source"
    min_owners: int = 3
    min_repositories: int = 5


def find_secrets(
    documents_df: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per candidate with ``kind``, ``start``, ``end``, ``secret_sha256``, ownership counts and ``verdict``.

    Offsets are in code points, and ``end`` is exclusive. ``start`` is the offset of the value, and ``match_start``
    is the offset of the full match, including any prefix such as ``token = "``.
    The verdict is ``example`` for a widely shared value, else ``placeholder`` for a dummy value, else ``live``.
    Candidates from duplicate rows are deduplicated, and spans of different kinds may coincide.
    """
    candidates_df = materialize(_extract_candidates(documents_df, config.column))
    secret_repos_df = candidates_df.select("secret_sha256", "repository").distinct()
    repos_per_owner_df = secret_repos_df.groupBy(
        "secret_sha256", substring_index("repository", "/", 1)
    ).count()
    ownership_counts_df = repos_per_owner_df.groupBy("secret_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
    is_widely_shared = (col("owners") >= config.min_owners) & (
        col("repositories") >= config.min_repositories
    )
    verdict = (
        when(is_widely_shared, "example")
        .when(col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    classified_df = lookup(
        candidates_df, ownership_counts_df, ["secret_sha256"]
    ).withColumn("verdict", verdict)
    return classified_df.drop("repository", "is_placeholder").distinct()


def scan_documents(
    documents_df: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of candidates sorted by offset.

    The array is empty for null or empty text.
    """
    secret = struct(
        "start", "end", "kind", "verdict", "repositories", "owners", "match_start"
    )
    secrets_df = (
        find_secrets(documents_df, config)
        .groupBy(*ROW_KEY)
        .agg(collect_list(secret).alias("secrets"))
    )
    joined_df = equi_join(
        documents_df.select(*row_key_columns()), secrets_df, ROW_KEY, nulls_match=True
    )
    return joined_df.select(
        "doc_id", coalesce(sort_array("secrets"), array()).alias("secrets")
    )


def redact_secrets(
    documents_df: DataFrame,
    config: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return all documents with each live credential replaced by ``mask``. Overlapping spans share one mask.

    If an ``n_chars`` column exists, it is recomputed for redacted rows. Only documents that contain a candidate
    are shuffled.
    """
    live_df = find_secrets(documents_df, config).where(col("verdict") == "live")
    preceding_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    live_df = live_df.withColumn(
        "masked_to", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    gap = when(col("start") >= col("masked_to"), array("masked_to", "start"))
    redactions_df = live_df.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )

    candidate_docs_df = equi_join(
        pack_documents(documents_df.where(_has_candidate())),
        redactions_df,
        ROW_KEY,
        nulls_match=True,
    )
    text = sanitize_text("row.text")
    unmasked_ranges = array_append("gaps", array("tail", length(text)))
    candidate_docs_df = candidate_docs_df.withColumn(
        "redacted", array_join(_extract_substrings(text, unmasked_ranges), mask)
    )
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in documents_df.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(documents_df.schema["n_chars"].dataType)
        )
    redacted_df = candidate_docs_df.select(
        when(col("tail").isNull(), col("row")).otherwise(redacted_row).alias("row")
    )
    return documents_df.where(~_has_candidate()).union(redacted_df.select("row.*"))


def _has_candidate() -> Column:
    return sanitize_text().rlike("|".join(kind.pattern for kind in SECRET_KINDS))


def _extract_candidates(documents_df: DataFrame, repository_col: str) -> DataFrame:
    """Extract candidate secrets, computing offsets in linear time as a running sum of gap and match lengths."""
    key_cols = [*ROW_KEY, "repository"]
    repository = coalesce(col(repository_col).cast("string"), lit("")).alias(
        "repository"
    )
    texts_df = documents_df.where(_has_candidate()).select(
        *row_key_columns(), repository, sanitize_text().alias("text")
    )
    matches_by_kind_df = texts_df.select(
        *key_cols,
        explode_records(
            {"kind": lit(kind.name), "matches": _find_matches(kind)}
            for kind in SECRET_KINDS
        ),
    )
    matches_df = matches_by_kind_df.select(
        *key_cols, "kind", inline("matches")
    ).distinct()
    cumulative_window = Window.partitionBy(*key_cols, "kind").orderBy("place")
    accepted_df = matches_df.withColumn(
        "end", F.sum("advance").over(cumulative_window).cast("int")
    ).where("accepted")
    start = (col("end") - col("length")).alias("start")
    match_start = (col("end") - col("match_length")).alias("match_start")
    return accepted_df.select(
        *key_cols, "kind", start, "end", match_start, "secret_sha256", "is_placeholder"
    )


def _find_matches(kind: SecretKind) -> Column:
    pattern = lit(kind.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("value"),
    )
    return transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: struct(
            index.alias("place"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["value"]).alias("length"),
            length(segment["match"]).alias("match_length"),
            segment["value"].rlike(kind.accept).alias("accepted"),
            segment["value"].rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
            sha2(segment["value"], 256).alias("secret_sha256"),
        ),
    )


def _extract_substrings(text: Column, ranges: Column) -> Column:
    """Return the substring for each ``[start, end]`` range. Avoids ``substring``, which rescans the text per range."""

    def slice_ranges(characters: Column) -> Column:
        return transform(
            ranges,
            lambda span: array_join(
                F.slice(characters, span[0] + 1, span[1] - span[0]), ""
            ),
        )

    return transform(array(split(text, "")), slice_ranges)[0]
