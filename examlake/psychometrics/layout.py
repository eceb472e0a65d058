"""Map items to booklet positions and align answer vectors with that layout."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.vectors import extract_positions
from examlake.ingest.items import resolve_positions, unpivot_item_positions
from examlake.ingest.parsing import parse_items_with_ids, parse_results
from examlake.operators.sizing import broadcast_limit, ensure_parallelism
from examlake.operators.summaries import create_inline_table

# The layout is embedded in every task's plan, so it must be small enough to broadcast. Real exams
# have a few hundred slots; thousands are allowed even when automatic broadcasts are disabled.
LAYOUT_BYTES_SETTING = "spark.examlake.layoutBytes"
_DEFAULT_LAYOUT_BYTES = 1 << 20
_SLOT_BYTES = 48


class Slot(NamedTuple):
    """An item at a specific position in a booklet."""

    co_caderno: int
    posicao: int
    co_item: int
    parametro_b: float | None
    item_mantido: int | None


class ExamLayout:
    """The slots of all booklets, indexed from 0 in booklet and position order."""

    def __init__(self, slots: Iterable[Slot]) -> None:
        self.slots = tuple(sorted(slots))

    @classmethod
    def read(cls, items_raw: DataFrame) -> ExamLayout:
        """Build the layout from the raw item table.

        Its size is limited to the larger of the broadcast threshold and `LAYOUT_BYTES_SETTING`.
        """
        configured_bytes = int(
            items_raw.sparkSession.conf.get(
                LAYOUT_BYTES_SETTING, str(_DEFAULT_LAYOUT_BYTES)
            )
        )
        max_slots = min(
            max(configured_bytes, broadcast_limit(items_raw), 0) // _SLOT_BYTES,
            2**31 - 2,
        )
        positions = resolve_positions(
            unpivot_item_positions(parse_items_with_ids(items_raw))
        )
        rows = positions.selectExpr(*Slot._fields).take(max_slots + 1)
        if len(rows) > max_slots:
            raise ValueError(
                f"The item file fills over {max_slots} booklet positions; raise {LAYOUT_BYTES_SETTING}."
            )
        return cls(Slot(*row) for row in rows)

    def where(self, predicate: Callable[[Slot], bool]) -> ExamLayout:
        """Return a layout with only the slots that satisfy `predicate`."""
        return ExamLayout(filter(predicate, self.slots))

    def kept(self) -> ExamLayout:
        """Filter to the items that the publisher retained for scoring."""
        return self.where(lambda slot: slot.item_mantido == 1)

    def within(self, max_logits: float) -> ExamLayout:
        """Filter to items with a known difficulty of at most `max_logits` in absolute value."""
        return self.where(
            lambda s: s.parametro_b is not None and abs(s.parametro_b) <= max_logits
        )

    def with_difficulties(self, difficulties: Mapping[int, float]) -> ExamLayout:
        """Filter to the items in `difficulties` and assign them those difficulty values."""
        matching_slots = self.where(lambda slot: slot.co_item in difficulties).slots
        return ExamLayout(
            slot._replace(parametro_b=difficulties[slot.co_item])
            for slot in matching_slots
        )

    @property
    def items(self) -> list[int]:
        """The distinct item ids in ascending order."""
        return sorted({slot.co_item for slot in self.slots})

    @property
    def item_of_slot(self) -> np.ndarray:
        """The index of each slot's item in `items`."""
        return np.searchsorted(self.items, [slot.co_item for slot in self.slots])

    @property
    def difficulties(self) -> np.ndarray:
        """The item difficulties, in the same order as `items`."""
        difficulty_by_item = {slot.co_item: slot.parametro_b for slot in self.slots}
        return np.array([difficulty_by_item[item] for item in self.items], dtype=float)

    def align(
        self, sheets: DataFrame, vector_col: str, pad: str | None = None
    ) -> DataFrame:
        """Add `answers`, the vector's characters at its booklet's slots, and their `first_slot`.

        Character `i` of `answers` maps to slot `first_slot + i`. `answers` ends where the vector
        does, unless `pad` fills the remaining slots, and is empty for a booklet without slots.
        """
        answers = F.lit("")
        first_slot = F.lit(0)
        slot_offset = 0
        for booklet, slots in groupby(self.slots, key=lambda slot: slot.co_caderno):
            positions = [slot.posicao for slot in slots]
            matches_booklet = F.expr(f"co_caderno = {booklet}")
            booklet_answers = extract_positions(vector_col, positions)
            if pad is not None:
                booklet_answers = F.rpad(booklet_answers, len(positions), pad)
            answers = F.when(matches_booklet, booklet_answers).otherwise(answers)
            first_slot = F.when(matches_booklet, slot_offset).otherwise(first_slot)
            slot_offset += len(positions)
        return sheets.withColumns({"answers": answers, "first_slot": first_slot})

    def label(self, per_slot: DataFrame) -> DataFrame:
        """Add `co_caderno` and `co_item` with a broadcast join on `slot`."""
        return per_slot.join(F.broadcast(self._table(per_slot.sparkSession)), "slot")

    def _table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (index, slot.co_caderno, slot.co_item)
            for index, slot in enumerate(self.slots)
        ]
        return create_inline_table(
            spark, rows, "slot int, co_caderno bigint, co_item bigint"
        )


def prepare_answer_sheets(results_raw: DataFrame) -> DataFrame:
    """Parse result records, repartitioning as needed to parallelise per-response processing."""
    return parse_results(ensure_parallelism(results_raw, "file_pos"))
