"""One function per job, each taking ``(spark, input_folder)``.

``input_folder`` holds the input tables as ``<name>.parquet`` (see
``cartonledger.schemas``).  Every function returns a lazy DataFrame over all
branches and weeks of the folder; jobs that write tables put them under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonledger.operators import additional as A
from cartonledger.operators import forms as FM
from cartonledger.operators import sales as S
from cartonledger.plans import approx as AP
from cartonledger.plans import attribution as AT
from cartonledger.plans import balance as B
from cartonledger.plans import checks as C
from cartonledger.plans import forecast as FC
from cartonledger.plans import handover as HO
from cartonledger.plans import history as H
from cartonledger.plans import intake as IN
from cartonledger.plans import ledger as LE
from cartonledger.plans import next_form as NF
from cartonledger.plans import proposal as PR
from cartonledger.plans import reach as RE
from cartonledger.plans import repaired as RB
from cartonledger.plans import repairs as RP
from cartonledger.plans import report as R
from cartonledger.plans import returns as RT
from cartonledger.plans import summaries as SM
from cartonledger.plans import transfers as TR
from cartonledger.streaming import jobs as ST
from cartonledger.session import fresh_path
from cartonledger.sinks.tables import stage
from cartonledger.sources import flat as FL
from cartonledger.sources import tabs as TB
from cartonledger.sources import xlsx as X
from cartonledger.sources.tables import read_district, read_inputs, read_table


def _model(spark: SparkSession, root: str):
    inputs = read_inputs(spark, root)
    return inputs, B.form_model(inputs)


# ---------------------------------------------------------------- forms

def form_version_select(spark: SparkSession, root: str) -> DataFrame:
    return FM.form_version_select(read_inputs(spark, root).form_files)


def sheet_range(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root)[1].sat_sheets


def sheet_pairing(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root)[1].pairing


def sheet_diff(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return FM.sheet_diff(inputs.form_files, inputs.form_cells)


def header_lowercase(spark: SparkSession, root: str) -> DataFrame:
    return FM.header_lowercase(read_inputs(spark, root).form_cells)


def header_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return FM.header_dedupe(read_inputs(spark, root).form_cells)


def schema_align(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return FM.schema_align(inputs.form_files, inputs.form_cells)


def column_order(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return FM.column_order(inputs.form_files, inputs.form_cells)


def column_diff(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return FM.column_diff(inputs.form_files, inputs.form_cells)


def leader_columns(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root)[1].leader_columns


def template_complete(spark: SparkSession, root: str) -> DataFrame:
    return FM.template_complete(_model(spark, root)[1])


def sku_prefix_filter(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root)[1].kept.select("file_id", "sheet", "row_no", "sku")


def lenient_number(spark: SparkSession, root: str) -> DataFrame:
    return FM.cell_numbers(read_inputs(spark, root).form_cells)


def row_sum(spark: SparkSession, root: str) -> DataFrame:
    return FM.row_sum(_model(spark, root)[1])


def sku_window_total(spark: SparkSession, root: str) -> DataFrame:
    return FM.sku_window_total(_model(spark, root)[1])


def allocation_long(spark: SparkSession, root: str) -> DataFrame:
    return B.allocation_long(_model(spark, root)[1])


def rounds_outer_join(spark: SparkSession, root: str) -> DataFrame:
    return B.rounds_outer_join(_model(spark, root)[1])


def distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    return B.distinct_skus(_model(spark, root)[1])


def form_validation(spark: SparkSession, root: str) -> DataFrame:
    return stage(C.form_validation(_model(spark, root)[1]), "form-findings")


def sku_on_many_sheets(spark: SparkSession, root: str) -> DataFrame:
    return SM.sku_on_many_sheets(_model(spark, root)[1])


def late_forms(spark: SparkSession, root: str) -> DataFrame:
    return C.late_forms(read_inputs(spark, root).form_files)


def missing_rounds(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _model(spark, root)
    return C.missing_rounds(model, inputs.additional, inputs.sales)


def form_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return C.form_revision_diff(inputs.form_files, inputs.form_cells)


# ---------------------------------------------------------------- sales

def roster_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return S.roster_dedupe(read_inputs(spark, root).roster)


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return C.roster_conflicts(read_inputs(spark, root).roster)


def team_lookup(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return S.team_lookup(inputs.sales, inputs.roster)


def pack_size(spark: SparkSession, root: str) -> DataFrame:
    return S.pack_sizes(read_inputs(spark, root).sales)


def box_to_carton(spark: SparkSession, root: str) -> DataFrame:
    return S.box_cartons(read_inputs(spark, root).sales)


def unit_normalize(spark: SparkSession, root: str) -> DataFrame:
    return S.unit_normalize(read_inputs(spark, root).sales)


def warehouse_filter(spark: SparkSession, root: str) -> DataFrame:
    return S.warehouse_locations(read_inputs(spark, root).sales)


def cartons_sold(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return S.cartons_sold(inputs.sales, inputs.roster, inputs.leaders)


def additional_by_sku(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return A.additional_by_sku(inputs.additional, inputs.leaders)


def sales_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return C.sales_dedupe(read_inputs(spark, root).sales)


def late_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return C.late_sales_lines(read_inputs(spark, root).sales)


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return stage(C.sales_quarantine(inputs.sales, inputs.roster, inputs.leaders), "sales-quarantine")


def unattributed_sales(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return C.unattributed_sales(inputs.sales, inputs.roster, inputs.leaders)


# ---------------------------------------------------------------- balance

def allocation_balance(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _model(spark, root)
    return B.allocation_balance(inputs, model)


def side_by_side(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _model(spark, root)
    return B.side_by_side_from(B.allocation_balance(inputs, model))


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    return SM.report_labels(read_inputs(spark, root).leaders)


def negative_balance_alerts(spark: SparkSession, root: str) -> DataFrame:
    return SM.negative_balance_alerts(allocation_balance(spark, root))


def leader_week_summary(spark: SparkSession, root: str) -> DataFrame:
    return SM.leader_week_summary(allocation_balance(spark, root))


def sheet_week_summary(spark: SparkSession, root: str) -> DataFrame:
    return SM.sheet_week_summary(allocation_balance(spark, root))


def oversold_top_skus(spark: SparkSession, root: str) -> DataFrame:
    return SM.oversold_top_skus(allocation_balance(spark, root))


def balance_running_total(spark: SparkSession, root: str) -> DataFrame:
    return SM.balance_running_total(allocation_balance(spark, root))


def allocation_week_change(spark: SparkSession, root: str) -> DataFrame:
    return SM.allocation_week_change(allocation_balance(spark, root))


def sell_through(spark: SparkSession, root: str) -> DataFrame:
    return SM.sell_through(allocation_balance(spark, root))


def unmatched_sales_skus(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _model(spark, root)
    sold = S.cartons_sold(inputs.sales, inputs.roster, inputs.leaders)
    extra = A.additional_by_sku(inputs.additional, inputs.leaders)
    return SM.unmatched_sales_skus(model, sold, extra)


def sold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _model(spark, root)
    sold = S.cartons_sold(inputs.sales, inputs.roster, inputs.leaders)
    return SM.sold_reconciliation(model, sold, B.allocation_balance(inputs, model))


def balance_version_delta(spark: SparkSession, root: str) -> DataFrame:
    return C.balance_version_delta(read_inputs(spark, root), B.allocation_balance)


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    """The balance as it stood after every form version on record."""
    inputs = read_inputs(spark, root).with_form_files(read_table(spark, root, "form_archive"))
    return H.balance_history(inputs.with_cells(read_table(spark, root, "form_archive_cells")))


def balance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The form cells, additions and sales lines behind every number of the balance."""
    return LE.balance_ledger(read_inputs(spark, root))


def transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Cartons that leaders hand over to settle each other's oversold SKUs."""
    inputs, model = _model(spark, root)
    return TR.transfer_plan(B.allocation_balance(inputs, model), inputs.leaders)


def allocation_proposal(spark: SparkSession, root: str) -> DataFrame:
    """Next week's Saturday form from the demand forecast, what is left over and the stock."""
    sold = stage(cartons_sold(spark, root), "cartons-sold")
    return PR.allocation_proposal(read_inputs(spark, root), sold, stage(FC.demand_forecast(sold), "forecast"))


# ---------------------------------------------------------------- forms typed by hand

def tab_rename_match(spark: SparkSession, root: str) -> DataFrame:
    """Wednesday tabs that were renamed, with the Saturday sheet they belong to."""
    district = read_district(spark, root)
    return RP.tab_rename_match(district.form_files, district.form_cells)


def leader_header_repair(spark: SparkSession, root: str) -> DataFrame:
    """Misspelt leader headers and whose columns they are."""
    district = read_district(spark, root)
    return RP.leader_header_repair(district.form_files, district.form_cells, district.leaders)


def quantity_slips(spark: SparkSession, root: str) -> DataFrame:
    """Allocations typed with a digit too many or too few."""
    district = read_district(spark, root)
    repairs = stage(RP.leader_header_repair(district.form_files, district.form_cells, district.leaders),
                    "header-repairs")
    cells = RP.with_repaired_headers(district.form_cells, repairs)
    return RP.quantity_slips(B.form_model(district.with_cells(cells)))


def next_form_template(spark: SparkSession, root: str) -> DataFrame:
    """Save every branch's blank form for next week and read the forms back."""
    path = fresh_path(spark, "next-forms")
    NF.write_next_forms(B.form_model(read_district(spark, root)), path)
    return NF.read_next_forms(spark, path)


def repaired_balance(spark: SparkSession, root: str) -> DataFrame:
    """The balance had all been written correctly, next to the balance as sent."""
    district, path = read_district(spark, root), fresh_path(spark, "repairs")
    RB.write_repairs(district, path)
    return RB.repaired_balance(district, path)


# ---------------------------------------------------------------- sales of a district

def uncounted_sales_repair(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines that count for nobody only because of how they were written."""
    district = read_district(spark, root)
    return RB.uncounted_sales_repair(district.sales, district.roster, district.leaders)


def returns_to_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sale that each returned line gives back."""
    return RT.returns_to_sales(read_district(spark, root).sales)


def reach_any_period(spark: SparkSession, root: str) -> DataFrame:
    """SKUs and customers served in any period; the summaries arrive in two runs, the last week in its own."""
    sales, path = read_district(spark, root).sales, fresh_path(spark, "reach")
    last = sales.agg(F.max("week")).first()[0]
    RE.add_reach(sales.where(F.col("week") < F.lit(last)), path)
    RE.add_reach(sales.where(F.col("week") == F.lit(last)), path)
    return RE.reach_of_periods(spark, path)


# ---------------------------------------------------------------- estimates

def approx_distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_skus(read_inputs(spark, root).sales)


def approx_cartons_quantiles(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return AP.approx_cartons_quantiles(inputs.sales, inputs.roster, inputs.leaders)


def top_salespeople_approx(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return AP.top_salespeople_approx(inputs.sales, inputs.roster, inputs.leaders)


def salesperson_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    return AP.salesperson_alias_groups(read_inputs(spark, root).sales)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.demand_forecast(stage(cartons_sold(spark, root), "cartons-sold"))


def demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the demand forecast misses on weeks that it has not seen."""
    return FC.forecast_backtest(stage(cartons_sold(spark, root), "cartons-sold"))


def team_attribution_model(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return AT.predict_unknown(inputs.sales, inputs.roster, inputs.leaders)


def team_attribution_holdout(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return AT.holdout_accuracy(inputs.sales, inputs.roster)


# ---------------------------------------------------------------- workbooks and reports

def workbook_ingest(spark: SparkSession, root: str) -> DataFrame:
    return X.workbook_cells(read_inputs(spark, root).uploads)


def uploaded_product_tabs(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the product tabs of uploaded forms; cover, summary and note tabs are never parsed."""
    return TB.scan_tabs(spark, f"{root}/form_uploads.parquet").where(F.col("sheet_no").between(*FM.SHEET_RANGE))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return stage(X.ingest_rejects(read_inputs(spark, root).uploads), "ingest-rejects")


def leader_report(spark: SparkSession, root: str) -> DataFrame:
    return R.leader_report(spark, read_inputs(spark, root), allow_rejects=True)


def report_write(spark: SparkSession, root: str) -> DataFrame:
    return R.report_write_job(spark, read_inputs(spark, root))


def report_append(spark: SparkSession, root: str) -> DataFrame:
    return R.report_append_job(spark, read_inputs(spark, root))


def workbook_export(spark: SparkSession, root: str) -> DataFrame:
    """Save a workbook per branch, week and leader, and list the saved files."""
    path = fresh_path(spark, "leader-workbooks")
    HO.write_workbooks(leader_report(spark, root), path)
    return HO.read_workbooks(spark, path)


def leader_report_labels_wide(spark: SparkSession, root: str) -> DataFrame:
    """Write a table per leader under the leader's own labels, and read all of them back."""
    path = fresh_path(spark, "labelled-reports")
    HO.write_labelled_tables(leader_report(spark, root), path)
    return HO.read_labelled_tables(spark, path)


def flat_workbook_load(spark: SparkSession, root: str) -> DataFrame:
    """Additions, sales and rosters from uploaded workbooks, written as typed tables."""
    path = fresh_path(spark, "flat-inputs")
    FL.write_flat_tables(read_table(spark, root, "intake_workbooks"), path)
    return FL.read_flat_tables(spark, path)


def report_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The leader report written from raw workbooks alone; unusable ones are skipped and listed."""
    path = fresh_path(spark, "intake-report")
    report = IN.report_from_workbooks(read_table(spark, root, "intake_workbooks"),
                                      read_table(spark, root, "intake_leaders"), f"{path}/rejects",
                                      allow_rejects=True)
    R.report_write(report, f"{path}/report")
    return R.read_report(spark, f"{path}/report")


def cells_append_resume(spark: SparkSession, root: str) -> DataFrame:
    return R.cells_append_job(spark, read_inputs(spark, root))


def balance_upsert(spark: SparkSession, root: str) -> DataFrame:
    return R.balance_upsert_job(spark, read_inputs(spark, root))


# ---------------------------------------------------------------- streams

def _stream_source(root: str, name: str) -> str:
    """Path pattern of a table for a file stream (a glob, so a single file works too)."""
    return f"{root}/{name}.parquet*"


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    out = fresh_path(spark, name)
    return out, f"{out}/_checkpoint"


def sold_stream(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    out, ckpt = _stream_paths(spark, "sold-stream")
    return ST.sold_stream(spark, _stream_source(root, "sales_orders"), inputs.roster, inputs.leaders,
                          out, ckpt)


def late_line_alerts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "late-line-alerts")
    return ST.late_line_alerts(spark, _stream_source(root, "sales_orders"), out, ckpt)


def sales_stream_watermark(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    out, ckpt = _stream_paths(spark, "sales-watermark")
    return ST.sales_stream_watermark(spark, _stream_source(root, "sales_orders"), inputs.roster,
                                     inputs.leaders, out, ckpt)


def form_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "form-arrivals")
    return ST.form_arrival_stream(spark, _stream_source(root, "form_files"), read_inputs(spark, root),
                                  out, ckpt)
