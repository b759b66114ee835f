"""The plans a data team would want: filters at the scan, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
from kontora.sources.tables import POSTINGS, read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rollup_aggregates_before_joining_the_hierarchy(spark, sf_small):
    from kontora.plans.postings import build_cost_centre_rollup
    from kontora.sources.tables import COST_CENTRES

    df = build_cost_centre_rollup(read_table(spark, sf_small, POSTINGS), read_table(spark, sf_small, COST_CENTRES))
    plan = plan_text(df).split("\n\n")[0]
    join_at = plan.index("Join")
    # The posting side of the join reads an aggregate of (year, cost centre), not raw postings.
    assert "HashAggregate" in plan[join_at:]
    assert "Generate" in plan[:join_at]
