"""Send a plan to the directory service. This is the only step that modifies accounts."""

import logging
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from math import ceil

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fallow.functions.scim import with_readback_state
from fallow.operators.deactivation import DISABLE, ENABLE
from fallow.sources.directory import DirectoryClient, call_directory, parse_active_flag
from fallow.sources.tables import SCHEMAS
from fallow.storage.scratch import materialize, materialize_and_count
from fallow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CALL_LOG = "sent_calls"
IN_FLIGHT = "calls_in_flight"

_LOG_SCHEMA = f"{SCHEMAS['patch_calls']}, run string, attempt int"
_REQUEST_SCHEMA = """
    user_id string, email string, requested_active boolean, payload string, run string, attempt int, call_id bigint"""


def dispatch(
    plan: DataFrame,
    connect: Callable[[], DirectoryClient],
    output: Warehouse,
    run_id: str,
    attempt: int = 1,
    senders: int = 8,
    wave_size: int = 1_000,
) -> DataFrame:
    """Send the plan's live requests from the executors, read each account back, and log both responses.

    Delivery is at-most-once per account and attempt, and every request sent gets a row in the call log.
    Requests are sent in small batches. Each batch is persisted before it is sent, and its responses are logged
    before the next one starts. A failed call aborts the run once its batch is logged, and a rerun sends the
    remaining requests. If a task or the whole job fails mid-batch, it is unknown which of its requests were
    sent. Those accounts are only read back and are logged without a status; a higher `attempt` retries the
    unconfirmed ones. Dry-run rows are never sent.

    Args:
        plan: DataFrame with `user_id`, `email`, `action` and `payload` columns.
        connect: Directory client factory, called once per task on the executor.
        output: Warehouse for the call log, which has the columns of `patch_calls`.
        run_id: Identifier used to track the run's progress.
        attempt: Attempt number. Increment it to retry the run's unconfirmed requests.
        senders: Number of concurrent requests. Set this according to the service's rate limit.
        wave_size: Approximate batch size, i.e. the number of requests sent between appends to the call log.

    Returns:
        The call log rows for this run.
    """
    is_current_run = col("run") == run_id
    _recover_in_flight_calls(connect, output, senders)
    pending, pending_count = materialize_and_count(
        _get_pending_requests(
            plan, output.read(CALL_LOG).filter(is_current_run), attempt
        )
    )
    log.info("%d requests are to be sent", pending_count)

    num_batches = ceil(pending_count / wave_size)
    metadata_cols = {"run": lit(run_id), "attempt": lit(attempt)}
    metadata_cols["call_id"] = xxhash64(*metadata_cols.values(), "user_id")
    metadata_cols["wave"] = pmod(xxhash64("user_id"), lit(max(num_batches, 1)))
    queue = materialize(pending.withColumns(metadata_cols).orderBy("wave"))
    for batch_index in range(num_batches):
        _send_batch(
            queue.filter(col("wave") == batch_index).drop("wave"),
            connect,
            output,
            senders,
        )
        log.info("wave %d of %d is sent and logged", batch_index + 1, num_batches)
    return output.read(CALL_LOG).filter(is_current_run).drop("run")


def _send_batch(
    requests: DataFrame,
    connect: Callable[[], DirectoryClient],
    output: Warehouse,
    senders: int,
) -> None:
    # Read from persisted files rather than a shuffle: losing shuffle output would rerun the sender tasks
    # as first attempts instead of retries.
    in_flight = output.overwrite(
        IN_FLIGHT, requests.repartition(senders, "user_id")
    ).coalesce(senders)
    responses = materialize(
        call_directory(in_flight, connect, _send, f"{_LOG_SCHEMA}, error string")
    )
    output.append(CALL_LOG, responses.filter(col("called_at").isNotNull()))
    if failure := responses.filter(col("error").isNotNull()).first():
        output.overwrite(IN_FLIGHT, requests.limit(0))
        raise ConnectionError(
            f"the call for account {failure.user_id} failed: {failure.error}"
        )


def _recover_in_flight_calls(
    connect: Callable[[], DirectoryClient], output: Warehouse, senders: int
) -> None:
    call_log = output.declare(CALL_LOG, _LOG_SCHEMA)
    if output.holds(IN_FLIGHT):
        in_flight = output.declare(IN_FLIGHT, _REQUEST_SCHEMA)
        unlogged, count = materialize_and_count(
            in_flight.join(call_log, "call_id", "left_anti")
        )
        if count:
            log.warning(
                "%d requests of a stopped run are only read back; a higher attempt sends them again",
                count,
            )
            output.append(
                CALL_LOG,
                call_directory(
                    unlogged.repartition(senders), connect, _read_back, _LOG_SCHEMA
                ),
            )


def _get_pending_requests(
    plan: DataFrame, call_log: DataFrame, attempt: int
) -> DataFrame:
    is_confirmed = col("active") == col("requested_active")
    processed = with_readback_state(call_log).filter(
        is_confirmed | (col("attempt") >= attempt)
    )
    return (
        plan.filter(col("action").isin(DISABLE, ENABLE) & col("user_id").isNotNull())
        .select(
            "user_id",
            "email",
            (col("action") == ENABLE).alias("requested_active"),
            "payload",
        )
        .dropDuplicates(["user_id"])
        .join(processed, "user_id", "left_anti")
    )


def _send(directory: DirectoryClient, request: dict) -> Iterator[dict]:
    """Patch an account and read it back, skipping the patch on a task retry or if its state already matches.

    Errors are returned rather than raised, because a failed task would lose its other responses.
    """
    result = dict(request)
    is_retry = TaskContext.get().attemptNumber() > 0
    try:
        current_state = directory.fetch_user(request["user_id"])
        result["called_at"] = datetime.now(UTC)
        if is_retry or parse_active_flag(current_state) == request["requested_active"]:
            result["readback"] = current_state
        else:
            result["patch_status"] = directory.patch_user(
                request["user_id"], request["payload"]
            )
            result["readback"] = directory.fetch_user(request["user_id"])
    except Exception as error:
        result["error"] = repr(error)
    yield result


def _read_back(directory: DirectoryClient, request: dict) -> Iterator[dict]:
    yield request | {
        "called_at": datetime.now(UTC),
        "readback": directory.fetch_user(request["user_id"]),
    }
