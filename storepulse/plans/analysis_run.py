"""The full analysis run written as one results document.

Sections: seasonality (format sensitivity, weekly peaks and drops), category
Pareto, loyalty cohorts with their summary and ticket path, stock gaps
(totals, top gaps, by category, by vendor), the promotion discount proxy and
the A/B results (assignment conflicts, balance, group metrics, Welch test).

The document is JSON lines, one row per result record: ``section`` names
the result and ``record`` holds the row as JSON.  What several sections are
made of (sold lines, stock gaps, weekly sales, cohorts) is computed once and
kept in a scratch folder.  Each section reads other columns of it, so Spark
would not find by itself that they share their work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cohorts, experiment, promo, sales, stock
from ..operators.base import sold_lines
from .tables import read_back, write_table

RESULT_SCHEMA = T.StructType([T.StructField("section", T.StringType()), T.StructField("record", T.StringType())])


def analysis_sections(tickets, lines, shops, products, vendors, promos, scratch: str) -> dict[str, DataFrame]:
    def once(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{scratch}/{name}")
        return read_back(tickets.sparkSession, f"{scratch}/{name}", df)

    sold = once("sold_lines", sold_lines(tickets, lines)
                .select("transaction_id", "sale_date", "store_id", "item_id", "quantity", "unit_price", "was_on_promo"))
    weekly = once("weekly", sales.weekly_gmv_by_format(tickets, shops))
    zero_filled = once("cohorts", cohorts.cohort_retention_zero_filled(tickets))
    gaps = once("stock_gaps", stock.stock_gaps(tickets, lines, shops, products, vendors, sold=sold))
    assignment = experiment.ab_assignment(promos)
    return {
        "seasonality": sales.seasonality_report(weekly),
        "pareto": sales.pareto_from_tables(tickets, lines, shops, products, sold=sold),
        "cohorts": zero_filled,
        "cohort_summary": cohorts.cohort_summary(zero_filled),
        "cohort_ticket_path": cohorts.cohort_ticket_path(zero_filled),
        "stock_gap_totals": stock.stock_gap_totals(gaps),
        "stock_gaps_top": stock.stock_gaps_top(gaps),
        "stock_gaps_by_category": stock.stock_gaps_by_category(gaps),
        "stock_gaps_by_vendor": stock.stock_gaps_by_vendor(gaps, vendors),
        "discount_proxy": promo.promo_discount_proxy(tickets, lines, products, sold=sold),
        "ab_assignment_conflicts": assignment.filter(F.col("had_conflict") | F.col("forced")),
        "ab_pre_balance": experiment.ab_pre_balance(tickets, assignment, shops),
        "ab_group_metrics": experiment.ab_group_metrics(tickets, assignment),
        "ab_welch": experiment.ab_welch(tickets, assignment),
    }


def results_document(sections: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record"))
             for name, df in sections.items()]
    doc = parts[0]
    for part in parts[1:]:
        doc = doc.unionByName(part)
    return doc


def analysis_results_run(tickets, lines, shops, products, vendors, promos, target: str) -> DataFrame:
    """Compute every section, write the results document to ``target`` and return it as read back.

    The folder ``<target>-scratch`` gets what the sections share.
    """
    doc = results_document(analysis_sections(tickets, lines, shops, products, vendors, promos, f"{target}-scratch"))
    doc.repartition(1).write.mode("overwrite").json(target)  # only the finished, short sections meet in one task
    return tickets.sparkSession.read.schema(RESULT_SCHEMA).json(target)


def section(document: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """One section of a results document as a typed DataFrame."""
    return (document.filter(F.col("section") == name)
            .select(F.from_json("record", schema).alias("r")).select("r.*"))
