"""Document fingerprints as invertible Bloom lookup tables (IBLTs), using only built-in SQL functions.

Each paragraph's digest is inserted into one cell in each of three subtables. A cell holds a count, the
XOR of its digests and the XOR of their checksums. Subtracting two tables cancels their shared
paragraphs, and peeling pure cells (those with a single digest) recovers the rest (Eppstein et al.,
"What's the difference? Efficient set reconciliation without prior context", 2011).

A table is a sparse array of its non-empty cells, so insertion, subtraction and peeling all reduce to
a sort and a merge. A fingerprint has at most ``3 * width`` cells, regardless of text length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialhouse.llm.corpus import unnest_input_row, nest_input_row, text_or_empty
from vialhouse.llm.expressions import bind

# Cells per subtable. Three subtables of 16 cells can almost always decode a difference of 20 paragraphs.
WIDTH = 16
_NUM_SUBTABLES = 3
_PEELING_PASSES = 12
# Maximum decode attempts. Each retry quadruples the number of cells.
_ATTEMPTS = 13


def compare_versions(
    docs: DataFrame, versions: Sequence[str] = (), width: int = WIDTH
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and a diff against each text column in ``versions``.

    Each version adds ``<version>_fingerprint`` and the struct ``<version>_change``, which holds the
    ``removed`` and ``added`` paragraph digests, the Jaccard similarity ``likeness`` (1 if neither text
    has paragraphs), and the number of ``attempts`` until the table was large enough to decode.

    Paragraphs are the distinct non-blank lines, so null, empty and blank texts share a fingerprint.
    Texts are never truncated. All rows, including duplicates, and all other columns are preserved;
    existing columns with the output names are overwritten.
    """
    text_cols = ["text", *versions]
    df = nest_input_row(
        docs,
        **{
            f"digests_{name}": paragraph_digests(text_or_empty(name))
            for name in text_cols
        },
    )
    df = df.withColumns(
        {
            f"cells_{name}": _merge_entries(
                _build_cell_entries(F.col(f"digests_{name}"), 1, width)
            )
            for name in text_cols
        }
    )
    output_cols = {"fingerprint": _write(F.col("cells_text"), width)}
    for name in versions:
        initial_diff = _subtract_tables(F.col("cells_text"), F.col(f"cells_{name}"))
        output_cols[f"{name}_fingerprint"] = _write(F.col(f"cells_{name}"), width)
        output_cols[f"{name}_change"] = _change(
            initial_diff, F.col("digests_text"), F.col(f"digests_{name}"), width
        )
    return unnest_input_row(df, **output_cols)


def reconcile_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints without their texts, returning ``removed``, ``added`` and ``decoded``.

    Unless ``decoded`` is true, the digest lists are incomplete and wider fingerprints are needed. The
    result is null if either fingerprint is null or their widths differ.
    """
    old_width, new_width = (
        F.substring_index(fingerprint, "|", 1).cast("bigint")
        for fingerprint in (old, new)
    )
    return F.when(
        old_width == new_width,
        _peel(_merge_entries(_subtract_tables(_read(old), _read(new))), old_width),
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of a text's non-blank lines."""
    paragraphs = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")) != ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _change(initial_diff: Column, old: Column, new: Column, width: int) -> Column:
    """Decode the difference of two fingerprints, retrying with larger tables rebuilt from the digests."""

    def try_decode(attempt: Column) -> Column:
        attempt_width = (width * F.pow(F.lit(4), attempt - 1)).cast("bigint")
        entries = F.when(attempt == 1, initial_diff).otherwise(
            F.concat(
                _build_cell_entries(old, 1, attempt_width),
                _build_cell_entries(new, -1, attempt_width),
            )
        )
        return F.struct(
            _peel(_merge_entries(entries), attempt_width).alias("found"),
            attempt.alias("attempts"),
        )

    def summarize_diff(state: Column) -> Column:
        removed = state["found"]["removed"]
        added = state["found"]["added"]
        similarity = F.coalesce(
            F.try_divide(F.size(old) - F.size(removed), F.size(old) + F.size(added)),
            F.lit(1.0),
        )
        return F.struct(
            F.sort_array(removed).alias("removed"),
            F.sort_array(added).alias("added"),
            F.when(state["found"]["decoded"], similarity).alias("likeness"),
            state["attempts"].alias("attempts"),
        )

    initial_state = F.struct(
        _diff_struct(_empty_digests(), _empty_digests(), F.lit(False)).alias("found"),
        F.lit(0).alias("attempts"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ATTEMPTS)),
        initial_state,
        lambda state, attempt: F.when(state["found"]["decoded"], state).otherwise(
            try_decode(attempt)
        ),
        summarize_diff,
    )


def _peel(cells: Column, width: Column) -> Column:
    """Decode a table by peeling: each pass removes the digests found in pure cells from all subtables."""

    def build_state(
        remaining_cells: Column, removed: Column, added: Column, is_stalled: Column
    ) -> Column:
        return F.struct(
            remaining_cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            is_stalled.alias("stuck"),
        )

    def find_pure_digests(remaining_cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            remaining_cells,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def remove_digests(state: Column, pure_digests: Column) -> Column:
        return build_state(
            _merge_entries(
                F.concat(
                    state["cells"],
                    _build_cell_entries(pure_digests[0], -1, width),
                    _build_cell_entries(pure_digests[1], 1, width),
                )
            ),
            F.concat(state["removed"], pure_digests[0]),
            F.concat(state["added"], pure_digests[1]),
            F.size(pure_digests[0]) + F.size(pure_digests[1]) == 0,
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        is_done = state["stuck"] | (F.size(state["cells"]) == 0)
        return F.when(is_done, state).otherwise(
            bind(pure_digests, lambda digests: remove_digests(state, digests))
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)),
        build_state(cells, _empty_digests(), _empty_digests(), F.lit(False)),
        peel_once,
        lambda state: _diff_struct(
            state["removed"], state["added"], F.size(state["cells"]) == 0
        ),
    )


def _build_cell_entries(digests: Column, sign: int, width: Column | int) -> Column:
    """Build the unmerged cell entries that insert (``sign=1``) or delete (``sign=-1``) digests."""

    def build_subtable_entries(subtable_index: int) -> Column:
        def build_entry(digest: Column) -> Column:
            slot = (
                F.pmod(F.xxhash64(digest, F.lit(subtable_index)), F.lit(width))
                * _NUM_SUBTABLES
                + subtable_index
            )
            return _cell_struct(
                slot, F.lit(sign).cast("bigint"), digest, _checksum(digest)
            )

        return F.transform(digests, build_entry)

    return F.concat(*map(build_subtable_entries, range(_NUM_SUBTABLES)))


def _subtract_tables(old: Column, new: Column) -> Column:
    """Return the unmerged cell entries of ``old`` minus ``new``."""
    negated = F.transform(
        new,
        lambda cell: _cell_struct(
            cell["slot"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return F.concat(old, negated)


def _merge_entries(entries: Column) -> Column:
    """Aggregate entries by slot and drop the resulting empty cells."""

    def add_cells(a: Column, b: Column) -> Column:
        digests, checksums = (
            a[field].bitwiseXOR(b[field]) for field in ("digests", "checks")
        )
        return _cell_struct(a["slot"], a["count"] + b["count"], digests, checksums)

    def reduce_slots(sorted_entries: Column, end_indices: Column) -> Column:
        def reduce_slot(end: Column, group_index: Column) -> Column:
            start = F.coalesce(F.get(end_indices, group_index - 1) + 1, F.lit(0))
            total = F.aggregate(
                F.sequence(start, end - 1),
                sorted_entries[end],
                lambda acc, i: add_cells(acc, sorted_entries[i]),
            )
            return F.when(start == end, sorted_entries[end]).otherwise(total)

        return F.transform(end_indices, reduce_slot)

    def merge_by_slot(sorted_entries: Column) -> Column:
        def get_index_if_slot_end(entry: Column, i: Column) -> Column:
            return F.when(
                ~F.get(sorted_entries, i + 1)["slot"].eqNullSafe(entry["slot"]), i
            )

        end_indices = F.filter(
            F.transform(sorted_entries, get_index_if_slot_end), lambda i: i.isNotNull()
        )
        return bind(end_indices, lambda indices: reduce_slots(sorted_entries, indices))

    cells = bind(F.sort_array(entries), merge_by_slot)
    return F.filter(
        cells,
        lambda cell: (cell["digests"] != 0)
        | (cell["count"] != 0)
        | (cell["checks"] != 0),
    )


def _write(cells: Column, width: int) -> Column:
    """Serialize a table as its width, followed by each cell's four fields in hexadecimal."""
    fields = ("slot", "count", "digests", "checks")
    serialized_cells = F.transform(
        cells, lambda cell: F.concat_ws(":", *(F.hex(cell[field]) for field in fields))
    )
    return F.concat_ws("|", F.lit(str(width)), serialized_cells)


def _read(fingerprint: Column) -> Column:
    hex_cells = F.transform(
        F.regexp_extract_all(fingerprint, F.lit(r"\|([^|]+)")),
        lambda cell: F.split(cell, ":"),
    )
    return F.transform(
        hex_cells,
        lambda cell: _cell_struct(
            *(F.conv(cell[i], 16, -10).cast("bigint") for i in range(4))
        ),
    )


def _cell_struct(
    slot: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        slot.alias("slot"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _diff_struct(removed: Column, added: Column, decoded: Column) -> Column:
    return F.struct(
        removed.alias("removed"), added.alias("added"), decoded.alias("decoded")
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _empty_digests() -> Column:
    return F.array().cast("array<bigint>")
