"""Document fingerprints made of closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A word ``k``-gram is a closed syncmer if its first or last ``s``-gram has the minimum hash. Selection depends only on
the k-gram itself, so a passage has the same anchors regardless of its position. About ``2 / (k - s + 1)`` of all
k-grams are selected, and every passage of ``2k - s - 1`` words contains at least one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.expressions import index_range, let, clean_text, extract_words

K, S = 5, 2


def fingerprint_documents(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Return ``doc_id`` and the ``anchors`` of its text for every row, without a shuffle.

    Null ids and duplicate rows are preserved, and identical texts get identical anchors. Null text is treated as empty,
    and long text is not truncated. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", anchors(clean_text(), k, s).alias("anchors"))


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Return a text's fingerprint: each distinct syncmer's ``hash`` and first word ``position``, sorted by hash.

    A tied minimum qualifies if it occurs at either end of the k-gram. A text with no syncmers, such as a very short,
    empty or null one, gets a single anchor covering all its words, so a fingerprint is never empty.
    """
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and less than k")

    def fingerprint_tokens(tokens: Column) -> Column:
        sgram_hashes = F.transform(
            index_range(F.size(tokens) - s + 1),
            lambda i: F.xxhash64(F.slice(tokens, i + 1, s)),
        )
        syncmers = let(
            F.sort_array(let(sgram_hashes, find_syncmers)), _deduplicate_by_hash
        )
        fallback = F.array(_build_anchor(F.hash(tokens), F.lit(0)))
        return let(
            syncmers,
            lambda selected: F.when(F.size(selected) > 0, selected).otherwise(fallback),
        )

    def find_syncmers(sgram_hashes: Column) -> Column:
        def is_closed(start: Column) -> Column:
            return F.least(
                sgram_hashes[start], sgram_hashes[start + (k - s)]
            ) == F.array_min(get_window(start))

        def get_window(start: Column) -> Column:
            return F.slice(sgram_hashes, start + 1, k - s + 1)

        starts = F.filter(index_range(F.size(sgram_hashes) - (k - s)), is_closed)
        return F.transform(
            starts, lambda start: _build_anchor(F.hash(get_window(start)), start)
        )

    return let(extract_words(F.coalesce(text, F.lit(""))), fingerprint_tokens)


def find_aligned_anchors(left: Column, right: Column) -> Column:
    """Return each aligned anchor's ``position`` in the left fingerprint and its ``shift`` in the right one.

    A shared anchor is aligned if its shift is zero or equals that of the previous or next shared anchor. A passage
    moved as a whole therefore matches, but an isolated phrase that both texts happen to use does not.
    """

    def tag_with_side(fingerprint: Column, side: int) -> Column:
        return F.transform(
            fingerprint,
            lambda anchor: F.struct(
                anchor["hash"].alias("hash"),
                F.lit(side).alias("side"),
                anchor["position"].alias("at"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def build_match(i: Column) -> Column:
            left_pos = merged[i]["at"]
            right_pos = merged[i + 1]["at"]
            return F.struct(
                left_pos.alias("position"), (right_pos - left_pos).alias("shift")
            )

        match_indexes = F.filter(
            index_range(F.size(merged) - 1),
            lambda i: merged[i]["hash"] == merged[i + 1]["hash"],
        )
        return F.sort_array(F.transform(match_indexes, build_match))

    def filter_aligned(matches: Column) -> Column:
        def is_aligned(match: Column, i: Column) -> Column:
            return match["shift"].isin(
                F.lit(0), F.get(matches, i - 1)["shift"], F.get(matches, i + 1)["shift"]
            )

        return F.filter(matches, is_aligned)

    return let(
        let(
            F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
            find_matches,
        ),
        filter_aligned,
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of two fingerprints' anchors that are aligned: 1 if identical, 0 if unrelated."""
    total = F.size(left) + F.size(right)
    return let(
        F.size(find_aligned_anchors(left, right)),
        lambda n_aligned: n_aligned / (total - n_aligned),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs in base 36."""

    def to_base36(number: Column) -> Column:
        return F.conv(number.cast("long").bitwiseAND(0xFFFFFFFF).cast("string"), 10, 36)

    pairs = F.transform(
        fingerprint,
        lambda anchor: F.concat_ws(
            ":", to_base36(anchor["hash"]), to_base36(anchor["position"])
        ),
    )
    return F.concat_ws(",", pairs)


def _build_anchor(content_hash: Column, position: Column) -> Column:
    return F.struct(content_hash.alias("hash"), position.alias("position"))


def _deduplicate_by_hash(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda anchor, i: ~anchor["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"]),
    )
