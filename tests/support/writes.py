"""Helpers for inspecting the writes, scans and shuffles in a job's physical plans."""

import re


def capture_write_plans(spark, job, path_pattern):
    """Run ``job`` and return the operator tree of each write whose path matches ``path_pattern``."""
    write_plans = _capture_write_descriptions(spark, job, path_pattern)
    return [
        plan.split("\n\n")[0].split("== Initial Plan ==")[0] for plan in write_plans
    ]


def capture_shuffled_columns(spark, job, column):
    """Run ``job`` and return the set of columns across all shuffles that include ``column``."""
    plans = "".join(_capture_plan_descriptions(spark, job))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    columns_per_shuffle = [re.findall(r"(\w+)#", names) for names in exchange_inputs]
    return {name for names in columns_per_shuffle if column in names for name in names}


def capture_scanned_columns(spark, job, column):
    """Run ``job`` and return the columns of each file scan that reads ``column``."""
    outputs = [
        re.search(r"Output.*", scan)[0]
        for scan in _capture_scan_descriptions(spark, job)
    ]
    columns_per_scan = [set(re.findall(r"(\w+)#", output)) for output in outputs]
    return [names for names in columns_per_scan if column in names]


def capture_scanned_tables(spark, job):
    """Run ``job`` and return the names of the scanned Parquet tables, one entry per scan."""
    return re.findall(
        r"Location: .*/(\w+)\.parquet",
        "\n".join(_capture_scan_descriptions(spark, job)),
    )


def _capture_scan_descriptions(spark, job):
    for plan in _capture_plan_descriptions(spark, job):
        tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
        for node_id in re.findall(r"Scan (?:parquet|csv) +\((\d+)\)", tree):
            yield plan.split(f"\n({node_id}) Scan ")[1].split("\n\n")[0]


def _capture_write_descriptions(spark, job, path_pattern):
    plans = _capture_plan_descriptions(spark, job)
    return [
        plan for plan in plans if re.search(rf"Arguments: file:\S*{path_pattern}", plan)
    ]


def _capture_plan_descriptions(spark, job):
    sc = spark.sparkContext._jsc.sc()
    store = spark._jsparkSession.sharedState().statusStore()
    sc.listenerBus().waitUntilEmpty()
    previous_id = (
        store.executionsList().last().executionId() if store.executionsCount() else -1
    )
    job()
    sc.listenerBus().waitUntilEmpty()
    executions = map(
        store.execution,
        range(previous_id + 1, store.executionsList().last().executionId() + 1),
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def shuffles(plan):
    """Count the shuffles in a plan returned by `capture_write_plans`."""
    return len(re.findall(r"\bExchange\b", plan))
