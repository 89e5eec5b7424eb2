"""Row visibility for the person asking: privileged roles see everything, others their own rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIVILEGED_ROLES = ("chairman", "mis-executive")


@dataclass(frozen=True)
class Viewer:
    role: str
    user_id: int | None = None
    privileged_roles: tuple[str, ...] = PRIVILEGED_ROLES

    @property
    def privileged(self) -> bool:
        return self.role in self.privileged_roles

    def require_id(self) -> int:
        if self.user_id is None:
            raise ValueError(f"a {self.role!r} viewer needs a user id to see owned rows")
        return self.user_id


# The chairman (user 1) sees every row; jobs run for the chairman unless told otherwise.
CHAIRMAN = Viewer("chairman", 1)


def owned_by(viewer: Viewer, *owner_cols: str) -> Column | None:
    """Predicate for rows the viewer may see, or None when the viewer sees every row.

    With several owner columns a row is visible when any of them names the viewer. The choice is
    made while the plan is built, so a privileged viewer's scan carries no filter at all.
    """
    if viewer.privileged:
        return None
    uid = viewer.require_id()
    cond = None
    for c in owner_cols:
        term = F.col(c) == F.lit(uid)
        cond = term if cond is None else (cond | term)
    return cond


def scoped(df: DataFrame, viewer: Viewer, *owner_cols: str) -> DataFrame:
    cond = owned_by(viewer, *(owner_cols or ("created_by",)))
    return df if cond is None else df.filter(cond)
