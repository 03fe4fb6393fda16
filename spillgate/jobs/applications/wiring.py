"""Build delivery applications from policy names and define their storage layout.

Each application uses the folder `<output>/app-<id>`, with topic tables in `topics`, dead letters from
its separate publisher in `published`, and offsets in `progress`.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from spillgate.operators.outgoing import format_for_display
from spillgate.operators.routing import Topic
from spillgate.plans.deliveries import DELIVERY_FLOW, DELIVERY_RULES
from spillgate.plans.flow import Flow
from spillgate.plans.policies import Policies, Publisher
from spillgate.session import session_settings
from spillgate.sinks.folders import Folder
from spillgate.sinks.topics import Sink, TopicTables
from spillgate.sources.logs import StoredLog
from spillgate.sources.parquet import BATCH_BYTES
from spillgate.sources.tables import BOOKING_RECORDS, Table
from spillgate.streaming.application import Application, ApplicationStopped
from spillgate.streaming.progress import Progress

RULES = "rules"
FIXED = "fixed"
PUBLISHER = "publisher"
STOP = "stop"

log = logging.getLogger(__name__)


def get_application_folder(output: Folder, application_id: str) -> Folder:
    """Return the application's folder under `output`."""
    return output / f"app-{quote(application_id, safe='')}"


def build_application(
    output: Folder,
    application_id: str,
    policy: str | Sequence[str | None],
    dlq_topic: str | None = None,
    *,
    flow: Flow = DELIVERY_FLOW,
    sink: Sink | None = None,
    publisher_sink: Sink | None = None,
) -> Application:
    """Build an application with a single failure policy, or one for each of the three phases.

    `rules` routes by the delivery rules, `fixed` sends to `dlq_topic`, and `publisher` sends to
    partition 0 of that topic through a separate sink. Any other value leaves the phase without a
    policy, as do `fixed` and `publisher` when `dlq_topic` is None.
    """
    app_folder = get_application_folder(output, application_id)
    policies_by_name = {RULES: DELIVERY_RULES}
    if dlq_topic is not None:
        policies_by_name[FIXED] = Topic(dlq_topic)
        policies_by_name[PUBLISHER] = Publisher(
            publisher_sink or TopicTables(app_folder / "published"), Topic(dlq_topic, 0)
        )
    policies = (
        Policies.everywhere(policies_by_name.get(policy))
        if isinstance(policy, str)
        else Policies(*map(policies_by_name.get, policy))
    )
    topic_sink = sink or TopicTables(app_folder / "topics")
    return Application(
        application_id, flow, policies, topic_sink, Progress(app_folder / "progress")
    )


def run_on_log(
    application: Application,
    data_dir: str,
    every: str | None = None,
    table: Table = BOOKING_RECORDS,
) -> None:
    """Run on the log in `data_dir`. Batch size is capped unless the application may stop, as only stops depend on order."""
    application.run(
        StoredLog(table.path(data_dir), None if application.may_stop else BATCH_BYTES),
        every,
    )


def run_concurrently(
    applications: Sequence[Application],
    run: Callable[[Application], None],
    max_workers: int = 4,
) -> None:
    """Run the applications in a thread pool, wait for all to finish, then raise the first error, if any."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(app.progress.folder.spark)(run), app)
            for app in applications
        ]
    for future in futures:
        future.result()


def concurrent_topic_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets each task keep one file open per topic instead of sorting rows by topic."""
    topic_count = (
        len([DELIVERY_FLOW.output_topic, *DELIVERY_RULES.topics()]) + 1
    )  # +1 for a fixed dead-letter topic
    # Spark falls back to sorting as soon as the number of open files reaches this limit.
    return session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(topic_count + 1)}
    )


def union_application_tables(
    applications: Sequence[Application], read_table: Callable[[Application], DataFrame]
) -> DataFrame:
    """Union the result of `read_table` for each application, adding an `application_id` column."""
    dfs = [
        read_table(app).withColumn("application_id", lit(app.application_id))
        for app in applications
    ]
    return reduce(DataFrame.unionByName, dfs)


def written_and_stopped(application: Application) -> DataFrame:
    """Return `read_application_output` with an `outcome` column, plus a row for each record blocking a partition."""
    outcome = when(isnull("error"), "written").otherwise("dead_letter")
    stops_df = application.progress.stops().withColumn("outcome", lit("stopped"))
    return (
        read_application_output(application)
        .withColumn("outcome", outcome)
        .unionByName(stops_df, allowMissingColumns=True)
    )


def read_application_output(application: Application) -> DataFrame:
    """Read the application's topic tables, including its publisher's, formatted for display."""
    sinks = [application.sink, *application.policies.separate_sinks()]
    return format_for_display(
        reduce(DataFrame.unionByName, [sink.read() for sink in sinks])
    )


@contextmanager
def logging_stops(reraise: bool = False) -> Iterator[None]:
    """Log `ApplicationStopped` and, unless `reraise` is set, suppress it so the caller can report on the run."""
    try:
        yield
    except ApplicationStopped as exc:
        log.error("%s", exc)
        if reraise:
            raise
