"""DuckDB statements of what the exactly stated analyses return.

Each statement runs over views named after the tables (``invoice_lines``,
``segment_centroids``, ``clv_draws``). They are used by the test suite to
check the Spark plans; the Spark plans never use them.
"""

from __future__ import annotations

from ledgerlens.plans import churn, clv, rfm

w = rfm.with_clean


def oracle_statements() -> dict[str, str]:
    return {
        "rfm_table": w(rfm.RFM_TABLE_SQL),
        "clv_summary": w(clv.CLV_SUMMARY_SQL),
    }
