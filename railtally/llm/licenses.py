"""Detect licences by the digest of their normalized text, using only built-in Spark functions.

Copies of a licence differ in case, line wrapping, punctuation, the copyright line, the holder's name and a few
spellings. Normalization removes those differences, so a single hash join finds matches regardless of catalog size.
Any other changed or added word yields a different digest and does not match, since the text may grant different rights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.documents import deduplicate_documents, text_or_empty
from railtally.runtime import broadcast_if_small

# Maps equivalent words to their canonical form, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
# Require a symbol, year or placeholder after "copyright", so a wrapped "copyright notice shall be..." line is kept.
_COPYRIGHT_LINE_PATTERN = r"(?md)^[^\p{L}\p{N}\n]*?(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|(?:\(c\)|©)[ \t]*\d{4}).*"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"
# The (prefix, suffix) phrases that surround the copyright holder's name in short licences.
_HOLDER_DELIMITERS = [
    ("neither the name", "may be used to endorse"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
]
_MAX_HOLDER_WORDS = 20


def _strip_copyright_holders(plain: Column) -> Column:
    stripped = plain
    for prefix, suffix in _HOLDER_DELIMITERS:
        holder_pattern = (
            rf"{prefix}s?(?: \w++){{1,{_MAX_HOLDER_WORDS}}}? {suffix}".replace(
                " ", r"\W++"
            )
        )
        stripped = F.regexp_replace(stripped, holder_pattern, f"{prefix} {suffix}")
    # These licences all disclaim liability, so skip the regexes for texts that don't.
    return F.when(plain.contains("liable"), stripped).otherwise(plain)


def normalize_license_text(text: Column) -> Column:
    """Lowercase, standardize spelling and strip copyright lines and holders, keeping only alphanumerics and newlines."""

    def normalize_spelling(plain: Column) -> Column:
        replaced = plain
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            replaced = F.regexp_replace(replaced, rf"\b{variant}\b", canonical)
        # A single regex check lets nearly all texts skip the chain of replacements.
        return F.when(
            plain.rlike(f"(?<![a-z])(?:{'|'.join(EQUIVALENT_SPELLINGS)})"), replaced
        ).otherwise(plain)

    cleaned = F.replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_LINE_PATTERN, ""),
        F.lit("&"),
        F.lit(" and "),
    )
    normalized = F.transform(
        F.transform(F.array(cleaned), _strip_copyright_holders), normalize_spelling
    )[0]
    return F.regexp_replace(normalized, _NON_ALPHANUMERIC_PATTERN, "")


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))


def license_digests(
    catalog: DataFrame, stored_digests: DataFrame | None = None
) -> DataFrame:
    """Return (digest, license_id) for a catalog of (license_id, text), unioned with any `stored_digests`.

    Deduplicates by digest, keeping the smallest id. Rows with a null id or digest, or empty normalized text, are dropped.
    """
    normalized = catalog.select(
        "license_id",
        _remove_newlines(normalize_license_text(F.col("text"))).alias("canonical"),
    )
    digests = normalized.filter("canonical != ''").select(
        F.sha2("canonical", 256).alias("digest"), "license_id"
    )
    if stored_digests is not None:
        digests = digests.union(stored_digests.select(digests.columns))
    return (
        digests.dropna().groupBy("digest").agg(F.min("license_id").alias("license_id"))
    )


def scan_licenses(
    docs: DataFrame, catalog: DataFrame, stored_digests: DataFrame | None = None
) -> DataFrame:
    """Match documents by digest against the licence texts and notices in `catalog`, plus any `stored_digests`.

    Returns one row per `doc_id`, with:

    - `digest`: the SHA-256 of the full normalized text, treating null text as empty;
    - `license_id`: the licence that matches the full text, as in a LICENSE file, or null;
    - `licenses`: the full-text match if any, otherwise the sorted ids of licences matching a whole paragraph or line.

    A small catalog's digests are broadcast, so only one narrow row per document or match is shuffled.
    """
    lines = F.col("lines")
    parts = F.concat(
        F.array(_remove_newlines(lines)),
        F.transform(F.split(lines, "\n\n"), _remove_newlines),
        F.split(lines, "\n"),
    )
    digests = (
        deduplicate_documents(docs)
        .select("doc_id", normalize_license_text(text_or_empty()).alias("lines"))
        .select(
            "doc_id", F.posexplode(F.array_distinct(parts)).alias("part_no", "part")
        )
        .select(
            "doc_id",
            (F.col("part_no") == 0).alias("entire"),
            F.sha2("part", 256).alias("digest"),
        )
    )
    is_full_text = F.col("entire")
    full_match_id = F.max(F.when(is_full_text, F.col("license_id")))
    return (
        digests.join(
            broadcast_if_small(license_digests(catalog, stored_digests)),
            "digest",
            "left",
        )
        .filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            full_match_id.alias("license_id"),
            F.when(full_match_id.isNull(), F.array_sort(F.collect_set("license_id")))
            .otherwise(F.array(full_match_id))
            .alias("licenses"),
        )
    )
