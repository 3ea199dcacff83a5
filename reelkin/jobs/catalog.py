"""Jobs that load the catalog and replay it to a topic."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelkin.operators.csv_records import parse_records, reporting_wrong_headers
from reelkin.operators.messages import encode_messages
from reelkin.operators.records import cast_numeric, has_rows
from reelkin.sources.store import Store, Version
from reelkin.sources.topics import Topic

log = logging.getLogger(__name__)


def land_catalog(files_df: DataFrame, store: Store) -> Version:
    """Overwrite the stored ``catalog`` with typed records from a CSV export.

    Files with an invalid header are reported and skipped. The existing catalog is preserved if the
    load fails. An empty export raises ValueError instead of overwriting a non-empty catalog.
    """
    draft = store.begin()
    with reporting_wrong_headers(files_df) as observed_df:
        draft.replace("catalog", cast_numeric(parse_records(observed_df)))
    previous_version = store.latest()
    if (
        previous_version
        and not has_rows(draft.table("catalog"))
        and has_rows(previous_version.table("catalog"))
    ):
        raise ValueError("The export holds no records, so the stored catalog was kept.")
    return draft.commit()


def publish_messages(catalog_df: DataFrame, topic: Topic) -> int:
    """Send each catalog row to the topic as a keyless message and return the message count."""
    observation = Observation()
    topic.send(
        encode_messages(catalog_df).observe(observation, F.count("*").alias("sent"))
    )
    sent_count = observation.get["sent"]
    log.info("Sent %d catalog rows", sent_count)
    return sent_count
