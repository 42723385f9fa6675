"""Merkle tree fingerprints of documents, using only built-in Spark functions.

The leaves are a text's paragraphs, each including its trailing line break. Paragraphs are grouped
into sections, which are hashed into the root. Sections use content-defined chunking: one ends after
an empty line or after any paragraph whose digest starts with 0 or 1. Since boundaries do not depend
on position, an edit changes only its ancestor nodes. Equal roots mean equal texts, and edits can be
located by following the nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallystar.functions.windows import exclusive_running_sum
from tallystar.llm.documents import deduplicate_by_doc_id
from tallystar.llm.expressions import let, total

# Matches a paragraph. Long ones are split at the first sentence boundary after 200 characters.
_LEAF_PATTERN = r"[^\n]{200,}?[.!?] |[^\n]*\n|[^\n]+"
_LAST_BOUNDARY_DIGIT = "1"
_BRANCH_DIGEST_LENGTH = 32


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the Merkle ``tree`` of every row, including duplicate and null ids."""
    return docs.select("doc_id", merkle_tree(col("text")).alias("tree"))


def merkle_tree(text: Column) -> Column:
    """Build a struct of the hex ``root`` digest and the ``sections`` with their ``paragraphs``.

    Sections and paragraphs both have a ``digest`` and a length in ``chars``. A null text is treated
    as empty and has no sections.
    """
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_LEAF_PATTERN), 0)
    leaves = transform(
        paragraphs, lambda p: _build_branch("paragraph", p, length(p).cast("bigint"))
    )
    return let(
        let(leaves, _build_sections),
        lambda sections: struct(
            _digest("root", array_join(sections["digest"], "")).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the fraction (0 to 1) of two texts' characters that are in shared paragraphs.

    A paragraph repeated within a text counts once. Equal texts, even empty ones, have similarity 1.
    """
    keys = _leaf_keys(tree)
    other_keys = _leaf_keys(other)
    shared_chars = _total_chars(array_intersect(keys, other_keys))
    combined_chars = _total_chars(array_distinct(keys)) + _total_chars(
        array_distinct(other_keys)
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(
        2 * shared_chars / combined_chars
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two outputs of ``fingerprint_documents``.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and the paragraph's zero-based
    ``start`` and length in ``chars`` within the old or new text, in code points. Documents with
    equal roots and sections present in both versions are skipped, so moved text is not an edit. A
    document present on only one side is reported as entirely removed or added. Rows with a null
    ``doc_id`` are ignored; for duplicate ids, the row with the smallest root is used.
    """
    versions = [
        deduplicate_by_doc_id(
            df.select("doc_id", "tree", col("tree.root").alias("text"))
        ).select("doc_id", col("tree").alias(name))
        for name, df in (("old", old), ("new", new))
    ]
    changed = (
        versions[0]
        .join(versions[1], "doc_id", "full")
        .filter("NOT old.root <=> new.root")
    )
    diffs = array(
        _mark_changed_parts("removed", col("old"), col("new")),
        _mark_changed_parts("added", col("new"), col("old")),
    )
    parts = changed.select("doc_id", inline(diffs)).select("*", posexplode("parts"))
    start = exclusive_running_sum(
        "col.chars", Window.partitionBy("doc_id", "change").orderBy("pos")
    )
    parts_with_offsets = parts.select("doc_id", "change", start.alias("start"), "col.*")
    return parts_with_offsets.filter("differs").drop("differs")


def _digest(kind: str, content: Column) -> Column:
    return sha2(concat(lit(f"{kind}:"), content), 256)


def _build_branch(kind: str, content: Column, chars: Column) -> Column:
    digest = left(_digest(kind, content), lit(_BRANCH_DIGEST_LENGTH))
    return struct(digest.alias("digest"), chars.alias("chars"))


def _build_sections(leaves: Column) -> Column:
    def end_if_boundary(leaf: Column, index: Column) -> Column:
        is_hash_boundary = left(leaf["digest"], lit(1)) <= _LAST_BOUNDARY_DIGIT
        return when(
            is_hash_boundary | (leaf["chars"] == 1) | (index == size(leaves) - 1),
            index + 1,
        )

    def split_leaves(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, size(ends))
        return zip_with(
            starts, ends, lambda start, end: F.slice(leaves, start + 1, end - start)
        )

    def build_section(paragraphs: Column) -> Column:
        branch = _build_branch(
            "section", array_join(paragraphs["digest"], ""), total(paragraphs["chars"])
        )
        return branch.withField("paragraphs", paragraphs)

    ends = F.filter(transform(leaves, end_if_boundary), lambda end: end.isNotNull())
    return transform(let(ends, split_leaves), build_section)


def _leaf_keys(tree: Column) -> Column:
    """Encode each leaf as digest plus length, as Spark intersects strings faster than structs."""
    leaves = flatten(tree["sections"]["paragraphs"])
    return transform(
        leaves, lambda leaf: concat(leaf["digest"], leaf["chars"].cast("string"))
    )


def _total_chars(keys: Column) -> Column:
    length_pos = lit(_BRANCH_DIGEST_LENGTH + 1)
    return total(transform(keys, lambda key: substr(key, length_pos).cast("bigint")))


def _mark_changed_parts(change: str, tree: Column, other: Column) -> Column:
    """Split a text into ordered ``parts``: one per shared section, otherwise one per paragraph."""
    tree_sections, other_sections = (
        coalesce(version["sections"], array()) for version in (tree, other)
    )

    def build_part(branch: Column, differs: Column) -> Column:
        return struct(branch["chars"].alias("chars"), differs.alias("differs"))

    def build_parts(missing_digests: Column) -> Column:
        def section_to_parts(section: Column) -> Column:
            paragraph_parts = transform(
                section["paragraphs"],
                lambda p: build_part(p, array_contains(missing_digests, p["digest"])),
            )
            differs = array_contains(missing_digests, section["digest"])
            return when(differs, paragraph_parts).otherwise(
                array(build_part(section, lit(False)))
            )

        return flatten(transform(tree_sections, section_to_parts))

    def collect_digests(sections: Column) -> Column:
        return concat(sections["digest"], flatten(sections["paragraphs"])["digest"])

    missing_digests = array_except(
        collect_digests(tree_sections), collect_digests(other_sections)
    )
    return struct(
        lit(change).alias("change"), let(missing_digests, build_parts).alias("parts")
    )
