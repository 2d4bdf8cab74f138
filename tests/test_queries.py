"""Check the built-in queries on the test tables against their reference SQL or error bounds."""

import io
import re
import zipfile
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import pytest

from plantseries.analytics.solar import ANGLE_FEATURES
from plantseries.queries import all_queries
from plantseries.queries.statements import SqlStatements
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql, to_pandas

STATEMENTS = SqlStatements()
QUERIES = all_queries()


@pytest.fixture
def query(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.fixture
def stated(data_dir):
    return lambda name: run_sql(STATEMENTS.sql(name), data_dir)


@pytest.mark.parametrize(
    ("name", "statement"),
    [("export_file_plan", "planned_files"), ("write_wide_csv", "hourly_file_contents")],
)
def test_files_match_reference_sql_and_have_unique_deterministic_paths(
    query, stated, name, statement
):
    files = query(name).toArrow()
    assert_same_rows(files.drop_columns("file_path"), stated(statement))
    assert sorted(set(files["file_path"].to_pylist())) == collect_sorted_rows(
        query(name), "file_path"
    )


def test_approx_quantiles_are_within_rank_tolerance(query, stated):
    series = (
        stated("counting_samples")
        .to_pandas()
        .dropna(subset="v")
        .groupby(["server_name", "tag_name"])["v"]
    )
    profiles = query("approx_value_quantiles").collect()
    assert len(profiles) == series.ngroups
    for row in profiles:
        values = series.get_group((row.server_name, row.tag_name)).to_numpy()
        assert (row.n_samples, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, value in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert (
                value in values
                and (values < value).mean() <= probability + 0.01
                and (values <= value).mean() >= probability - 0.01
            )


def test_approx_active_tag_counts_are_within_tolerance(query, stated):
    estimated = to_pandas(query("approx_active_tags"))
    exact = to_pandas(stated("exact_active_tags"))
    assert estimated.iloc[:, :3].equals(exact.iloc[:, :3])
    for column in ("active_tags", "active_tags_5d"):
        assert (
            (estimated[column] - exact[column]).abs()
            <= np.maximum(0.05 * exact[column], 2)
        ).all()


def test_tracker_clusters_have_low_within_cluster_variance(query, stated):
    clustered = query("tracker_day_clusters").toArrow()
    assert_same_rows(clustered.drop_columns("cluster_no"), stated("tracker_days"))
    days = clustered.to_pandas()
    features = days[list(ANGLE_FEATURES)]
    assigned_sq_dist = (
        (features - features.groupby(days.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [
            ((features - centroid) ** 2).sum(axis=1)
            for centroid in features.groupby(days.cluster_no).mean().to_numpy()
        ],
        axis=0,
    )
    assert (
        days.cluster_no.between(0, 3).all()
        and (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.95
    )
    assert (
        assigned_sq_dist.sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


def test_power_curve_holdout_mae_is_within_tolerance_of_binned_median_baseline(
    query, stated
):
    predicted = query("wind_power_curve_model").toArrow()
    held_out = stated("held_out_hours")
    assert_same_rows(
        predicted.drop_columns("expected_power"), held_out.drop_columns("baseline")
    )
    predicted = predicted.to_pandas()
    held_out = held_out.to_pandas()
    assert np.isfinite(predicted.expected_power).all()
    assert (predicted.expected_power - predicted.power_avg).abs().mean() <= 1.2 * (
        held_out.baseline - held_out.power_avg
    ).abs().mean()


def parse_cells_with_element_tree(content: bytes):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, name):
        exists = f"xl/{member}" in archive.namelist()
        return (
            ElementTree.fromstring(archive.read(f"xl/{member}")).findall(
                f".//{{*}}{name}"
            )
            if exists
            else []
        )

    shared_strings = [
        "".join(entry.itertext()) for entry in find_elements("sharedStrings.xml", "si")
    ]
    rel_targets = {
        rel.get("Id"): rel.get("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    for sheet in find_elements("workbook.xml", "sheet"):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        for cell in find_elements(rel_targets[rel_id].removeprefix("/xl/"), "c"):
            letters, digits = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
            col_no = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                - 1
            )
            match cell.get("t"), cell.findtext("{*}v"):
                case "s", raw_value:
                    text = shared_strings[int(raw_value)]
                    cell_type = "text"
                case "inlineStr", _:
                    text, cell_type = "".join(cell.itertext()), "text"
                case "b", raw_value:
                    text = "TRUE" if raw_value == "1" else "FALSE"
                    cell_type = "boolean"
                case type_code, raw_value:
                    text = raw_value
                    cell_type = "text" if type_code == "str" else "number"
            if text:
                yield sheet.get("name"), int(digits) - 1, col_no, text, cell_type


@pytest.fixture
def draft_cells(data_dir):
    drafts = pq.read_table(f"{data_dir}/draft_workbooks.parquet").to_pylist()
    readable_drafts = [
        draft for draft in drafts if zipfile.is_zipfile(io.BytesIO(draft["file_bytes"]))
    ]
    return sorted(
        (draft["workbook_id"], *cell)
        for draft in readable_drafts
        for cell in parse_cells_with_element_tree(draft["file_bytes"])
    )


def test_workbook_cells_match_reference_parser(query, draft_cells):
    assert collect_sorted_rows(query("read_sheet_cells")) == draft_cells
    headers = {
        (workbook_id, sheet, col): text
        for workbook_id, sheet, row, col, text, _ in draft_cells
        if row == 0
    }
    data_cells = [
        (workbook_id, sheet, row, col, headers.get((workbook_id, sheet, col)), text)
        for workbook_id, sheet, row, col, text, _ in draft_cells
        if row
    ]
    assert collect_sorted_rows(query("promote_header")) == data_cells
