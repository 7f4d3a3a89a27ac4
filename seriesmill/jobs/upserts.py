"""Upserts into the indicators and observations tables. Both are atomic and idempotent, and never delete rows."""

import logging

from pyspark.sql import DataFrame

from seriesmill.operators.constraints import find_indicator_violations
from seriesmill.operators.indicators import merge_config
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import estimate_size_in_bytes, materialize_unless_small
from seriesmill.operators.staging import StagedRows, refused_fetches, storable_rows
from seriesmill.schemas import (
    FETCH_ORDER,
    SERIES_CONFIG,
    STORED_OBSERVATIONS,
    require_columns,
)
from seriesmill.sources.store import Store
from seriesmill.sources.table import Draft, stage_and_publish

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when a write is aborted because it would violate a store constraint."""


def upsert_indicators(
    store: Store, config: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Register the configured series, and return all stored series with the ``action`` taken on each.

    New series are never assigned an ``indicator_id`` that occurs in ``taken``. The merged table is checked for
    nulls and duplicate keys before it is published.
    """
    require_columns(config, SERIES_CONFIG.names)
    draft = store.indicators.draft().write(
        merge_config(config, store.read_indicators(), taken)
    )
    if violation := find_indicator_violations(draft.read()).first():
        raise ConstraintError(
            f"indicator {violation.indicator_id} breaks the rule {violation.rule}"
        )
    draft.publish()
    return store.indicators.read()


def upsert_observations(store: Store, staged: DataFrame) -> None:
    """Upsert cleaned rows, accepting or rejecting each fetch as a whole. Rejections are recorded with a reason.

    A previously rejected fetch stays rejected. Accepted rows are final: an invalid row in a later call only
    blocks further rows from that fetch. Use ``upsert_partial_fetches`` if a fetch may still be incomplete.
    Small batches are written alongside the table and large ones are merged into it. Each value records its
    source fetch, so a late-arriving older fetch never overwrites newer data.
    """
    require_columns(staged, STORED_OBSERVATIONS.names)
    if staged.isEmpty():
        log.warning("no rows to upsert into %s", store.path)
        return
    staged_rows = StagedRows(store.without_refused(staged), store.read_indicators())

    def stage_observations() -> Draft:
        incoming = materialize_unless_small(staged_rows.incoming())
        return store.observations.stage_upsert(
            store.behind_loads(incoming), estimate_size_in_bytes(incoming)
        )

    stage_and_publish(
        store.spark,
        lambda: store.refused_fetches.stage_upsert(staged_rows.refused),
        stage_observations,
    )


def upsert_partial_fetches(store: Store, staged: DataFrame) -> None:
    """Upsert rows from fetches that may span multiple calls, arrive out of order or be redelivered.

    An invalid row in even the last batch invalidates the whole fetch. Rows therefore go to ``store.open_fetches``,
    where they are visible immediately but only become final after ``Store.settle``.
    """
    # Publish rejections first so that readers never see rows invalidated by the same call.
    stage_and_publish(
        store.spark,
        lambda: store.refused_fetches.stage_upsert(
            refused_fetches(staged, store.read_indicators())
        ),
        lambda: store.open_fetches.stage_upsert(
            get_latest_rows(storable_rows(staged), store.open_fetches.key, FETCH_ORDER)
        ),
    )
