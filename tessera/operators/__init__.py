"""DataFrame -> DataFrame operators."""

from tessera.operators.aggregates import (
    count_rows,
    distinct_rows,
    first_per_group,
    global_mean,
    group_count,
    group_mean,
    group_sum,
    number_rows,
    partition_count,
    partition_distinct_count,
    partition_sum,
    sort_rows,
    top_k,
    with_group_totals,
)
from tessera.operators.cells import (
    apply_mutations,
    cells_wide,
    delete_cells,
    delete_latest_cells,
    filter_rows_by_cell,
    get_cells,
    latest_cells,
    put_cells,
    scan_cells,
)
from tessera.operators.changes import (
    delete_keys,
    delete_rows,
    insert_rows,
    merge_change_log,
    update_rows,
)
from tessera.operators.cleaning import (
    drop_missing,
    drop_sparse_lines,
    drop_sparse_rows,
    fill_constant,
    impute_mean,
    is_missing,
    keep_present,
    missing_count,
    missing_profile,
    nullify_tokens,
    project,
    removal_report,
    rename_columns,
    sparse_line_report,
)

__all__ = [
    "apply_mutations", "cells_wide", "count_rows", "delete_cells", "delete_keys",
    "delete_latest_cells", "delete_rows", "distinct_rows", "drop_missing", "drop_sparse_lines",
    "drop_sparse_rows", "fill_constant", "filter_rows_by_cell", "first_per_group", "get_cells",
    "global_mean", "group_count", "group_mean", "group_sum", "impute_mean", "insert_rows",
    "is_missing", "keep_present", "latest_cells", "merge_change_log", "missing_count",
    "missing_profile", "nullify_tokens", "number_rows", "partition_count", "partition_distinct_count",
    "partition_sum", "project", "put_cells", "removal_report", "rename_columns", "scan_cells",
    "sort_rows", "sparse_line_report", "top_k", "update_rows", "with_group_totals",
]
