"""Run a dispatch whose worker crashes mid-batch. Needs its own process because the shared session does not retry tasks."""

import sys
from pathlib import Path

from fallow import Warehouse
from fallow.operators.deactivation import with_request_columns
from fallow.session import build_session
from fallow.workflows.dispatch import dispatch
from tests.fake_directory import FakeDirectory


def main(base_dir: str, fail_on: str, *user_ids: str) -> None:
    """Dispatch to a service that ignores all updates, so checking account state first cannot mask a resend on retry."""
    settings = {
        "spark.master": "local[2,3]",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    spark = build_session(local_cores=2, settings=settings)
    accounts_df = spark.createDataFrame(
        [(user_id, f"{user_id}@x.test") for user_id in user_ids],
        "user_id string, email string",
    )
    service = FakeDirectory(
        Path(base_dir), stubborn=user_ids, breaks_on=fail_on, breaks_with=SystemExit
    )
    warehouse = Warehouse(spark, "retried", f"{base_dir}/tables")
    dispatch(
        with_request_columns(accounts_df, active=False, dry_run=False),
        service,
        warehouse,
        "june",
        senders=1,
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
