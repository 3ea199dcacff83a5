"""The poster store: a ``listing`` of objects and their binary ``contents``, stored as Parquet."""

from pyspark.sql import DataFrame

from reelkin.operators.joins import prefilter_by_keys
from reelkin.operators.posters import poster_uploads, upsert_listing
from reelkin.session import materialize
from reelkin.sources.store import Store, Version

_CONTENT_KEY_COLUMNS = ["object_name", "etag"]


def ingest_assets(
    files_df: DataFrame, store: Store, initial_listing_df: DataFrame | None = None
) -> Version:
    """Upsert a folder's top-level posters by object name, without deleting any objects.

    Content already stored under the same name and ETag is not rewritten. A new store is seeded
    with ``initial_listing_df``, the listing of the bucket's pre-existing objects.
    """
    draft = store.begin(store.latest())
    uploads_df = poster_uploads(files_df)
    if "listing" in draft:
        listing_df = draft.table("listing")
        # Compare on metadata so that only the bodies of new posters can be shuffled.
        metadata_df = materialize(uploads_df.drop("body"))
        new_objects_df = metadata_df.join(
            draft.table("contents"), _CONTENT_KEY_COLUMNS, "anti"
        )
        new_objects_df = materialize(new_objects_df.select("object_name"))
        new_contents_df = prefilter_by_keys(
            uploads_df, new_objects_df, "object_name"
        ).join(new_objects_df, "object_name", "semi")
        draft.append("contents", new_contents_df)
    else:
        listing_df = (
            uploads_df.limit(0) if initial_listing_df is None else initial_listing_df
        )
        draft.replace("contents", uploads_df)
        metadata_df = draft.table("contents")
    draft.replace("listing", upsert_listing(listing_df, metadata_df))
    return draft.commit()


def stored_posters(version: Version) -> DataFrame:
    """Return ``object_name``, ``etag`` and the current ``body`` of every uploaded poster."""
    return version.table("contents").join(
        version.table("listing"), _CONTENT_KEY_COLUMNS, "semi"
    )
