"""Column names, labels and options shared by the history operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HistoryColumns:
    """Names of the columns that the history operators read and write."""

    uid: str = "unique_identifier"
    facility: str = "detention_facility_code"
    in_ts: str = "detention_book_in_date_time"
    out_ts: str = "detention_book_out_date_time"
    reason: str = "detention_release_reason"
    stay_in_ts: str = "stay_book_in_date_time"
    stay_out_ts: str = "stay_book_out_date_time"
    stay_out_date: str = "stay_book_out_date"
    stay_reason: str = "stay_release_reason"
    in_date: str = "detention_book_in_date"
    out_date: str = "detention_book_out_date"
    stay_in_date: str = "stay_book_in_date"
    detention_id: str = "detention_id"
    stay_id: str = "stay_id"
    stay_number: str = "stay_number"
    first_stay: str = "first_stay"
    total_stays: str = "total_num_stays"
    rn: str = "rn"
    birth_year: str = "birth_year"
    # A column that splits a person's rows into histories that don't see each other, if any.
    apart: str | None = None
    # Release reason labels with a meaning of their own.
    transferred: str = "Transferred"
    removed: str = "Removed"

    # Orders used by the window operators. Stints are ordered by book-in
    # time, then book-out time with open stints last, then by id, so that
    # every ordering is total and results do not depend on row order.
    def stint_order(self) -> list[Column]:
        return [
            F.col(self.in_ts).asc(),
            F.col(self.out_ts).asc_nulls_last(),
            F.col(self.detention_id).asc(),
        ]

    def stint_order_desc(self) -> list[Column]:
        return [
            F.col(self.in_ts).desc(),
            F.col(self.out_ts).desc_nulls_first(),
            F.col(self.detention_id).desc(),
        ]

    def person_keys(self) -> list[str]:
        return [self.uid] if self.apart is None else [self.uid, self.apart]

    def person(self) -> WindowSpec:
        return Window.partitionBy(*self.person_keys())

    def stay(self) -> WindowSpec:
        # Every stay window starts with the person key, so all windows of a
        # job share one shuffle on the person.
        return Window.partitionBy(*self.person_keys(), self.stay_id)


COLUMNS = HistoryColumns()

FULL = (Window.unboundedPreceding, Window.unboundedFollowing)
PRIOR = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class CleaningOptions:
    """Switches between the literal cleaning semantics and alternatives.

    The defaults are the standard rules, kept as they are even where they
    surprise (see README); each switch selects the alternative.

    keep_parenthesized: keep the case of codes in parentheses in final_charge.
    skip_null_reasons: backfill a stay reason from the last non-transfer stint
        reason instead of the final stint's reason only.
    null_outcome_is_false: treat a stay with an unknown outcome as not removed
        when deriving previously_removed.
    recount_after_merge: recompute total_num_stays and first_stay after
        transfer stays are merged.
    gender_scope: None leaves gender unchanged; "entity" takes the latest
        known gender per person.
    """

    keep_parenthesized: bool = False
    skip_null_reasons: bool = False
    null_outcome_is_false: bool = False
    recount_after_merge: bool = False
    gender_scope: str | None = None


@dataclass(frozen=True)
class PanelOptions:
    """Options of the daily panel.

    stay_counter: "detention" counts days within the stint (the default);
        "stay" counts days within the whole stay.
    keep_empty: keep stints whose clipped day range is empty as one row with
        a null day.
    """

    stay_counter: str = "detention"
    keep_empty: bool = False
