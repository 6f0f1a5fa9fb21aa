"""Named jobs over a folder of archive tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected. ``tables_dir`` holds one Parquet file per table
(``payloads.parquet``, ``sheet_cells.parquet`` and so on).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from regstats.operators import calendars as C
from regstats.operators import fund_pages as FP
from regstats.operators import instruments as IN
from regstats.operators import links as L
from regstats.operators import members as M
from regstats.operators import panels as P
from regstats.operators import reports as RP
from regstats.operators import responses as RS
from regstats.operators import returns as R
from regstats.operators import revisions as RV
from regstats.operators import sinks as SK
from regstats.operators import stored_panels as SP
from regstats.operators import tables as TB
from regstats.sources import sheets as S
from regstats.sources.archives import extract_archives, zip_payloads
from regstats.sources.csv_tables import read_panel_files
from regstats.sources.pages import decoded
from regstats.sources.tables import computed_once, read_table, scratch_folder


def _payloads(spark, d):
    return read_table(spark, d, "payloads")


# ---- pages -----------------------------------------------------------------


def decode_payloads(spark: SparkSession, d: str) -> DataFrame:
    """Response bytes to text (UTF-8, declared charset, else Latin-1), mojibake cleaned."""
    return decoded(_payloads(spark, d)).select("doc_id", "encoding", "html").dropDuplicates(["doc_id"])


def filter_valid_pages(spark: SparkSession, d: str) -> DataFrame:
    """Whether each table-page response looks like a complete table page, and why not."""
    return TB.page_validity(_payloads(spark, d))


def first_valid_attempt(spark: SparkSession, d: str) -> DataFrame:
    """Per table link, the valid payload a rerun keeps (latest fetch)."""
    checked = TB.page_checks(_payloads(spark, d)).select(
        "doc_id", "dataset", "period", "url", "link_idx", "attempt", "fetched_at", "valid"
    )
    return TB.first_valid_attempt(checked).select(
        "url", "doc_id", "dataset", "period", "link_idx", "attempt"
    )


def _first_pages_with_titles(spark, d):
    named = TB.named_valid_pages(_payloads(spark, d)).select(
        "doc_id", "dataset", "period", "url", "link_idx", "attempt", "fetched_at",
        "title", "from_fallback", "table_name", "valid",
    )
    first = TB.first_valid_attempt(named.drop("from_fallback"))
    flags = named.select("doc_id", "from_fallback").dropDuplicates(["doc_id"])
    return first.join(flags, "doc_id")


def extract_titles(spark: SparkSession, d: str) -> DataFrame:
    """Title of each chosen table page: first <h3> text, else 'cuadro_NN'."""
    return _first_pages_with_titles(spark, d).select("doc_id", "title", "from_fallback")


def slugify_titles(spark: SparkSession, d: str) -> DataFrame:
    """Titles to ASCII table names of at most 180 characters."""
    return _first_pages_with_titles(spark, d).select("doc_id", "table_name")


def chosen_table_pages(spark: SparkSession, d: str) -> DataFrame:
    """One page per dataset, period and table name; the highest link position wins."""
    return TB.choose_pages(_payloads(spark, d)).select(
        "dataset", "period", "table_name", "doc_id", "link_idx", "collisions"
    )


def _grids(spark, d, datasets=None):
    p = _payloads(spark, d)
    return TB.chosen_grids(p) if datasets is None else TB.chosen_grids(p, datasets)


def html_to_cells(spark: SparkSession, d: str) -> DataFrame:
    """First table of each chosen page as a cell grid, spans expanded."""
    return P.html_to_cells(_grids(spark, d))


def apply_headers(spark: SparkSession, d: str) -> DataFrame:
    """Value cells with their label, two header texts, raw text and number."""
    return P.apply_headers(_grids(spark, d))


def normalize_text_numbers(spark: SparkSession, d: str) -> DataFrame:
    """Chilean number tokens rewritten inside every cell text."""
    return P.normalize_text_numbers(_grids(spark, d))


def parse_locale_numbers(spark: SparkSession, d: str) -> DataFrame:
    """Whole-cell Chilean number parsing of value cells."""
    return P.parse_locale_numbers(_grids(spark, d))


def coerce_numeric(spark: SparkSession, d: str) -> DataFrame:
    """Normalized cell text to numbers; anything but a plain decimal is null."""
    return P.coerce_numeric(_grids(spark, d))


def normalize_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Metric headers renamed: 'MMUS$' to 'MMUSD', '%Fondo' to 'PCT'."""
    return P.normalize_metrics(_grids(spark, d))


def drop_empty_rows(spark: SparkSession, d: str) -> DataFrame:
    """Grid rows with any text, renumbered densely."""
    return P.drop_empty_rows(_grids(spark, d)).select("doc_id", "row_idx", "new_row_idx", "col_idx", "text")


def _long_panel(grids):
    return P.long_panel(grids).select(*P.PANEL_COLUMNS)


def portfolio_panel(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Aggregate-portfolio tables of every month as one long panel."""
    return RP.stored_panel(_payloads(spark, d), "carteras_agregadas", _long_panel, to or scratch_folder(spark, "portfolio_panel"))


def statement_panel(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Quarterly financial-statement tables as one long panel by fund and heading."""
    return RP.stored_panel(_payloads(spark, d), "eeff", _long_panel, to or scratch_folder(spark, "statement_panel"))


def manager_panel(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Detailed-portfolio tables as a long panel by manager, metric and instrument."""
    return RP.stored_panel(_payloads(spark, d), "carteras_inversion", P.manager_panel, to or scratch_folder(spark, "manager_panel"))


def manager_panel_by_fund(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Every fund's own page of the detailed portfolios as one panel by fund and manager."""
    return FP.stored_manager_panel(
        _payloads(spark, d), read_table(spark, d, "fund_pages"), read_table(spark, d, "funds"), to or scratch_folder(spark, "manager_panel_by_fund")
    )


def _panels(spark, d):
    return [panel(spark, d) for panel in (portfolio_panel, manager_panel_by_fund, manager_panel, statement_panel)]


def _dictionary(panels):
    return IN.instrument_dictionary(reduce(DataFrame.unionByName, [panel.select("period", "instrument") for panel in panels]))


def instrument_dictionary(spark: SparkSession, d: str) -> DataFrame:
    """One name for instrument labels that differ only by encoding, accents, case or spacing."""
    return _dictionary(_panels(spark, d))


def portfolio_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Each fund's holdings in the aggregate portfolios against the sum over its managers."""
    panels = _panels(spark, d)
    first = chosen_table_pages(spark, d).where("dataset = 'carteras_agregadas' AND link_idx = 1").groupBy("period").agg(F.min("table_name").alias("table_name"))
    aggregate = panels[0].join(first, ["period", "table_name"], "left_semi").withColumnRenamed("agent", "fund")
    return IN.portfolio_reconciliation(aggregate, panels[1], read_table(spark, d, "funds"), _dictionary(panels))


def stored_panel_check(spark: SparkSession, d: str) -> DataFrame:
    """Every stored panel file by manager compared with the landed page it should come from."""
    return SP.stored_panel_check(read_table(spark, d, "panel_files"), manager_panel_by_fund(spark, d), read_table(spark, d, "funds"))


def value_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Published values that differ between the first and the latest landed version of a table."""
    return RV.value_revisions(_payloads(spark, d))


def name_columns_by_position(spark: SparkSession, d: str) -> DataFrame:
    """Legacy Fondo_<agent>_<metric> names of aggregate-table columns by position."""
    return P.name_columns_by_position(_grids(spark, d, ("carteras_agregadas",)))


def positional_to_long(spark: SparkSession, d: str) -> DataFrame:
    """Legacy aggregate panel from positional names; null values dropped."""
    return P.positional_to_long(_grids(spark, d, ("carteras_agregadas",)))


def write_panel(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """The fund holdings panel exported as CSV by month, as read back from the files."""
    path = to or scratch_folder(spark, "fund_panel_csv")
    months = _payloads(spark, d).where("dataset = 'carteras_agregadas'").select("period")
    SK.export_fund_panel(positional_to_long(spark, d), path, months)
    return SK.read_fund_panel(spark, path)


def read_long_csv(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Stored panel files combined into one panel, written as a table; files that are no panel are listed beside it."""
    path = to or scratch_folder(spark, "combined_panel")
    rows = read_panel_files(read_table(spark, d, "panel_files"))
    rows.withColumn("skipped", F.col("record").isNull()).write.partitionBy("skipped").parquet(path)
    return spark.read.schema(f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, skipped boolean").parquet(path).where("NOT skipped").drop("skipped")


def holdings_growth(spark: SparkSession, d: str) -> DataFrame:
    """Aggregate-portfolio holdings with their value a year earlier and the growth since."""
    return P.holdings_growth(P.long_panel(_grids(spark, d, ("carteras_agregadas",))).select(*P.PANEL_COLUMNS))


# ---- links -----------------------------------------------------------------


def extract_links(spark: SparkSession, d: str) -> DataFrame:
    """Every anchor of every index page with position, absolute URL and context."""
    return L.extract_links(_payloads(spark, d)).select(*L.LINK_COLUMNS)


def select_table_links(spark: SparkSession, d: str) -> DataFrame:
    """Anchors of each index page that are tables of its dataset."""
    return L.select_table_links(L.extract_links(_payloads(spark, d)))


def extract_script_links(spark: SparkSession, d: str) -> DataFrame:
    """Spreadsheet targets named in document.location.href assignments."""
    return L.extract_script_links(_payloads(spark, d))


def first_matching_link(spark: SparkSession, d: str) -> DataFrame:
    """Per portfolio index page and fund, the first export link in that fund's row."""
    return L.first_matching_link(
        L.extract_links(_payloads(spark, d)), L.fund_row_labels(read_table(spark, d, "funds"))
    ).select("doc_id", "fund", "pos", "abs_url")


def first_table_link(spark: SparkSession, d: str) -> DataFrame:
    """Per index page, the first link titled 'Html'."""
    return L.first_table_link(L.extract_links(_payloads(spark, d)))


def first_link_by_context(spark: SparkSession, d: str, phrase: str = L.DEFAULT_PHRASE) -> DataFrame:
    """Per aggregate index page, the first table link whose list item mentions a phrase."""
    return L.first_link_by_context(L.extract_links(_payloads(spark, d)), phrase)


def count_published(spark: SparkSession, d: str) -> DataFrame:
    """Table links announced by each month's latest index page."""
    return L.count_published(_payloads(spark, d))



# ---- workbook sheets: returns ----------------------------------------------


def _cells(spark, d):
    return read_table(spark, d, "sheet_cells")


def _returns(spark, d):
    return R.prepare_returns(S.read_return_sheet(_cells(spark, d)), read_table(spark, d, "funds"))


def coerce_dates(spark: SparkSession, d: str) -> DataFrame:
    """Column-0 text of workbook rows as dates, null on failure."""
    return S.coerce_dates(_cells(spark, d))


def read_return_sheet(spark: SparkSession, d: str) -> DataFrame:
    """Monthly real returns in percent per workbook, fund and month."""
    return S.read_return_sheet(_cells(spark, d))


def prepare_returns(spark: SparkSession, d: str) -> DataFrame:
    """Returns as fractions with the fund's display name."""
    return _returns(spark, d)


def returns_in_range(spark: SparkSession, d: str, lo=R.DEFAULT_LO, hi=R.DEFAULT_HI, snapshot=None) -> DataFrame:
    """Return rows inside an inclusive date range, or at one month."""
    return R.returns_in_range(_returns(spark, d), lo, hi, snapshot)


def cumulative_return(spark: SparkSession, d: str) -> DataFrame:
    """Cumulative compounded return in percent per series and month."""
    return R.cumulative_return(R.returns_in_range(_returns(spark, d)))


def growth_index(spark: SparkSession, d: str, base=R.DEFAULT_BASE, mode: str = "pin") -> DataFrame:
    """Compounded growth index with the base month pinned to 1 or rebased."""
    return R.growth_index(R.returns_in_range(_returns(spark, d)), base, mode)


def calendar_markers(spark: SparkSession, d: str, odd_only: bool = True) -> DataFrame:
    """June samples of the cumulative return, labelled by year."""
    return R.calendar_markers(cumulative_return(spark, d), odd_only)


def drawdown_curve(spark: SparkSession, d: str) -> DataFrame:
    """Compounded curve, running peak and drawdown per series and month."""
    return R.drawdown_curve(R.returns_in_range(_returns(spark, d)))


def risk_summary(spark: SparkSession, d: str) -> DataFrame:
    """Annual return, volatility, ratio, max drawdown and positive share per series."""
    return R.risk_summary(_returns(spark, d))


# ---- workbook sheets: assets -----------------------------------------------


def _asset_values(spark, d):
    return S.asset_values(_cells(spark, d))


def _managers(spark, d):
    return read_table(spark, d, "managers")


def read_asset_sheets(spark: SparkSession, d: str) -> DataFrame:
    """Asset sheets to typed rows below their 'FECHA' header, fund tagged."""
    return S.read_asset_sheets(_cells(spark, d))


def dedupe_headers(spark: SparkSession, d: str) -> DataFrame:
    """Asset sheet headers cleaned and made unique as X, X_2, X_3."""
    return S.dedupe_headers(_cells(spark, d))


# ---- calendars -------------------------------------------------------------


def _requests(spark, d):
    return read_table(spark, d, "period_requests")


def month_spine(spark: SparkSession, d: str) -> DataFrame:
    """All months of each download request, inclusive."""
    return C.month_spine(_requests(spark, d))


def quarter_spine(spark: SparkSession, d: str) -> DataFrame:
    """Quarter-close months of each request's range."""
    return C.quarter_spine(_requests(spark, d))


def weekday_spine(spark: SparkSession, d: str) -> DataFrame:
    """Weekdays of each requested price year with the daily file key."""
    return C.weekday_spine(_requests(spark, d))


def partition_plan(spark: SparkSession, d: str) -> DataFrame:
    """Download requests expanded into expected partitions, invalid ones marked."""
    return C.partition_plan(_requests(spark, d))


# ---- audit -----------------------------------------------------------------


def _stored(spark, d):
    return read_table(spark, d, "stored_files")


# ---- responses and archives ------------------------------------------------


def classify_responses(spark: SparkSession, d: str) -> DataFrame:
    """Each response labelled ok, absent, failed or wrong_type."""
    return RS.classify_responses(_payloads(spark, d))


def unzip_members(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Safe members of every landed ZIP, written as files, or a bad_zip row."""
    archives = zip_payloads(_payloads(spark, d))
    folder = F.concat_ws("/", "dataset", "period", F.url_encode("doc_id"))
    return computed_once(extract_archives(archives, to or scratch_folder(spark, "members"), folder))


def archive_members_written(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Members of the latest readable ZIP of each dataset and period, as read back from their store."""
    return SK.member_digests(SK.write_latest_members(_payloads(spark, d), to or scratch_folder(spark, "latest_members")))


def _stored_members(spark, d, dataset):
    """Members of the latest readable ZIP of each period of one dataset, stored first."""
    return SK.write_latest_members(_payloads(spark, d).where(F.col("dataset") == dataset), scratch_folder(spark, "latest_members"))


def instrument_price_history(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Prices of every instrument and day from the daily price archives; unreadable lines are stored apart."""
    return M.stored_prices(_stored_members(spark, d, "precios_if"), to or scratch_folder(spark, "instrument_prices"))


def instrument_returns(spark: SparkSession, d: str) -> DataFrame:
    """Price change of every instrument from one priced day to the next."""
    return M.instrument_returns(instrument_price_history(spark, d))


def balance_growth(spark: SparkSession, d: str) -> DataFrame:
    """Balance-form amounts by month, manager and fund, with their growth over twelve months."""
    return M.balance_growth(_stored_members(spark, d, "balance_d1"))


def ingest_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Expected items per dataset and period by outcome."""
    return RS.ingest_coverage(_payloads(spark, d), _requests(spark, d))


def price_archive_ingest(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Per requested weekday: price-file key, outcome and extracted members; archives and members are stored as files."""
    return RS.price_archive_ingest(_payloads(spark, d), _requests(spark, d), to or scratch_folder(spark, "price_archive_ingest"))


def balance_d1_ingest(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Per requested balance-form month: outcome and extracted members; archives and members are stored as files."""
    return RS.balance_d1_ingest(_payloads(spark, d), _requests(spark, d), to or scratch_folder(spark, "balance_d1_ingest"))


def unit_value_archive(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Latest yearly unit-value export per fund, its bytes kept unchanged."""
    chosen = computed_once(RS.unit_value_archive(_payloads(spark, d)))
    SK.write_unit_values(_payloads(spark, d), chosen, to or scratch_folder(spark, "unit_values"))
    return chosen


def unit_value_returns(spark: SparkSession, d: str) -> DataFrame:
    """Monthly return of every fund and manager from the daily unit values."""
    return R.unit_value_returns(RS.unit_value_texts(_payloads(spark, d)))


def manager_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Managers of each fund ranked every month by their return over 3, 12, 36 and 60 months."""
    return R.manager_ranking(unit_value_returns(spark, d))


def net_flows(spark: SparkSession, d: str) -> DataFrame:
    """Money that moved into or out of every fund and manager each month."""
    return R.net_flows(RS.unit_value_texts(_payloads(spark, d)))


def refetch_list(spark: SparkSession, d: str) -> DataFrame:
    """Published tables that have no usable page yet, to be fetched again."""
    return RS.refetch_list(_payloads(spark, d))


def quarantine_report(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Responses that yield no table or archive, with the first reason; they are stored apart."""
    report = computed_once(RS.quarantine_report(_payloads(spark, d)))
    SK.write_quarantine(_payloads(spark, d), report, to or scratch_folder(spark, "quarantine"))
    return report


def write_raw_archive(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Keeps every landed payload's bytes by dataset and period; returns their size and SHA-256."""
    return SK.write_raw_archive(_payloads(spark, d), to or scratch_folder(spark, "raw_archive"))


# ---- combined panels and files ---------------------------------------------


def union_periods(spark: SparkSession, d: str) -> DataFrame:
    """Per-period wide aggregate tables appended by column name; gaps are null."""
    return P.wide_panel(P.long_panel(_grids(spark, d, ("carteras_agregadas",))))


def wide_panel_unpivot(spark: SparkSession, d: str) -> DataFrame:
    """The combined wide panel unpivoted again, label and period kept, nulls kept."""
    wide = union_periods(spark, d)
    return P.unpivot_wide(wide, ("period", "table_name", "row_idx", "instrument"))


def diversification_panel(spark: SparkSession, d: str, phrase: str = L.DEFAULT_PHRASE) -> DataFrame:
    """The diversification report of each month, kept wide and stacked across months."""
    return RP.diversification_panel(_payloads(spark, d), phrase)


def ingest_html_tables(spark: SparkSession, d: str) -> DataFrame:
    """Typed facts of every chosen table of the three HTML datasets, with error rows."""
    return RP.ingest_html_tables(_payloads(spark, d))


def write_table_csv(spark: SparkSession, d: str, to: str | None = None) -> DataFrame:
    """Every chosen table written as one CSV file, and its text: two header rows, BOM first."""
    return SK.write_table_csvs(_grids(spark, d), to or scratch_folder(spark, "table_csv"))


def panel_upsert(spark: SparkSession, d: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Panel built from payloads before ``cutoff``, then merged with the later ones."""
    from regstats.plans.panel_store import merge_payloads, read_panel
    from regstats.sources.tables import scratch_folder

    root = scratch_folder(spark, "panel_upsert")
    p = _payloads(spark, d)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    merge_payloads(spark, p.filter(F.col("fetched_at") < cut), root)
    merge_payloads(spark, p.filter(F.col("fetched_at") >= cut), root)
    return read_panel(spark, root)
