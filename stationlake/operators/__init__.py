"""DataFrame-to-DataFrame transformations.

Two properties of the data drive most query plans here. A sub-daily station may report at any rate,
so its readings are never shuffled into a single task. A station's *current* daily, hourly or
monthly rows are bounded by its date range, so once versions are deduplicated they can safely share
a window partition or an array.
"""
