"""Deduplicate invoices by invoice number and separate new invoices from existing ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_if_small, measured


def deduplicate_keep_first(invoices: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the earliest record for each invoice number, with all its columns."""
    return _deduplicate_by_invoice_no(invoices, order, F.min_by)


def deduplicate_keep_last(invoices: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest record for each invoice number, with all its columns."""
    return _deduplicate_by_invoice_no(invoices, order, F.max_by)


def semi_join_on_invoice_no(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``existing`` rows whose invoice number is in the deduplicated ``incoming`` rows.

    ``existing`` is usually much larger, so small key sets are broadcast to avoid shuffling it.
    """
    return existing.join(
        broadcast_if_small(incoming.select("invoice_no")), "invoice_no", "left_semi"
    )


def get_new_invoices(
    incoming: DataFrame,
    order: Sequence[str],
    find_existing: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the earliest incoming record for each invoice number that does not exist yet.

    Given invoice numbers, ``find_existing`` must return all of those that already exist. It may
    also return other existing numbers.
    """
    deduplicated, is_small = measured(deduplicate_keep_first(incoming, order))
    incoming_keys = deduplicated.select("invoice_no")
    existing_keys = find_existing(incoming_keys).select("invoice_no")
    if is_small:
        # An anti-join can only broadcast its right side, so filter that to the incoming keys first.
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(incoming_keys), "invoice_no", "left_semi")
        )
    return deduplicated.join(existing_keys, "invoice_no", "left_anti")


def _deduplicate_by_invoice_no(
    invoices: DataFrame,
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, an aggregation reduces heavily duplicated keys before the shuffle.
    value_columns = [name for name in invoices.columns if name != "invoice_no"]
    deduplicated = invoices.groupBy("invoice_no").agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("offer")
    )
    return deduplicated.select("invoice_no", "offer.*")
