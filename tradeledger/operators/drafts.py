"""Sale drafts: what clerks typed but did not post yet.

A draft keeps everything as typed text, so ids and numbers may be blank, padded or wrong.  Lines
are taken apart for look-ups and put back in their order; only one draft's lines ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.numbering import consecutive_numbers
from tradeledger.functions.text import strip_spaces
from tradeledger.operators.admission import admit
from tradeledger.operators.posting import (STORE, NewRows, Posted, allocate_ids, conform, first_failure, sale_changes,
                                           store_stock)
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import MONEY, Snapshot

NOBODY = 0
COUNT, PRICE = r"^[0-9]+$", r"^[0-9]+(\.[0-9]{1,2})?$"


def typed(c: Column, pattern: str, kind: str) -> Column:
    """The number that a text states, or NULL if it isn't written as ``pattern`` or is too large."""
    text = strip_spaces(c)
    return F.when(text.rlike(pattern), text.try_cast(kind))


def _known(snap: Snapshot, table: str, *columns: str) -> DataFrame:
    """Rows of ``table`` under their id as text."""
    return snap[table].select(F.col("id").cast("string").alias("_text"), F.col("id").alias("_id"), *columns)


def draft_lines(snap: Snapshot, drafts: DataFrame) -> DataFrame:
    """One row for each draft line: the typed texts, the numbers they state and the known product."""
    lines = drafts.select(F.col("id").alias("draft_id"), F.posexplode("orders").alias("pos", "o")).select(
        "draft_id", "pos", F.nullif(strip_spaces(F.col("o.product_id")), F.lit("")).alias("typed_product"),
        typed(F.col("o.quantity"), COUNT, "bigint").alias("quantity"),
        typed(F.col("o.price_per_item"), PRICE, "decimal(18,2)").alias("price_per_item"),
        F.col("o.product_description").alias("description"))
    products = _known(snap, "product", "part_number")
    return lines.join(products, F.col("typed_product") == F.col("_text"), "left").drop("_text").withColumnRenamed("_id", "product_id")


def draft_details(snap: Snapshot) -> DataFrame:
    """Drafts with names in place of ids, their lines in the order typed.

    An unknown product keeps the text that was typed for it, a blank customer is NULL and an
    unknown one has no name, and staff id 0, which stands for nobody, is left out.
    """
    drafts = snap["sale_draft"]
    lines = draft_lines(snap, drafts).groupBy("draft_id").agg(F.array_sort(F.collect_list(F.struct(
        "pos", "typed_product", "part_number", "description", "quantity", "price_per_item"))).alias("lines"))
    staff = (drafts.select("id", F.posexplode("employees_belong").alias("pos", "employee_id"))
             .where(F.col("employee_id") != NOBODY)
             .join(F.broadcast(snap["employee"].select(F.col("id").alias("employee_id"), "fullname")), "employee_id", "left")
             .groupBy(F.col("id").alias("_for")).agg(F.array_sort(F.collect_list(
                 F.struct("pos", "employee_id", "fullname"))).alias("staff")))
    customer = F.nullif(strip_spaces("customer_id"), F.lit(""))
    found = (drafts.withColumn("customer_id", customer)
             .join(_known(snap, "client", F.col("name").alias("customer")), F.col("customer_id") == F.col("_text"), "left")
             .join(lines, F.col("id") == F.col("draft_id"), "left").join(staff, F.col("id") == F.col("_for"), "left"))
    no = lambda c: F.coalesce(F.transform(c, lambda x: x.dropFields("pos")), F.array())
    return found.select("id", "date", "official", "total_price", "customer_id", "customer",
                        no("lines").alias("lines"), no("staff").alias("staff"))


def draft_register(snap: Snapshot) -> DataFrame:
    """All drafts with names in place of ids, the newest first."""
    return draft_details(snap).orderBy(F.desc_nulls_last("date"), F.desc("id"))


def draft_summary(snap: Snapshot) -> DataFrame:
    """One row: how many drafts there are, and the draft itself if it is the only one."""
    drafts = snap["sale_draft"]
    whole = F.struct(*drafts.columns)
    return drafts.agg(F.count(F.lit(1)).alias("drafts"), F.first(whole).alias("only")).select(
        "drafts", F.when(F.col("drafts") == 1, F.col("only")).alias("only"))


def save_drafts(snap: Snapshot, requests: DataFrame) -> Posted:
    """Stores drafts as they are.  ``requests``: ``seq`` and the columns of a draft but its id.

    Only what every draft needs is checked: a date ('date') and lines ('lines').  New ids follow
    the existing ones in seq order.
    """
    out = cut_lineage(requests.withColumn("reason", first_failure(
        (F.col("date").isNull(), "date"), (F.coalesce(F.size("orders"), F.lit(0)) <= 0, "lines")))
        .withColumn("accepted", F.col("reason").isNull()))
    new = cut_lineage(allocate_ids(out.where("accepted").drop("id"), snap["sale_draft"], "id"))
    outcomes = out.select("seq", "accepted", "reason").join(
        new.select("seq", F.col("id").alias("draft_id")), "seq", "left").select("seq", "draft_id", "accepted", "reason")
    return Posted(outcomes, {"sale_draft": NewRows(snap["sale_draft"], conform(new, "sale_draft"))})


def post_drafts(snap: Snapshot) -> Posted:
    """Turns all finished drafts into sales, in order of date (NULL last) and then id.

    Reasons: 'customer' or 'product' (not the id of one), 'quantity' (not a whole number above 0),
    'price' (not a number with at most two decimals), 'employee' (neither 0 nor the id of one),
    'stock' (more than is left of a product).  Accepted drafts become sales and leave the drafts.
    The report ``sold`` has one row for each product on an accepted draft: in how many it is, how
    much of it was sold, and what is left in the store.
    """
    drafts = cut_lineage(consecutive_numbers(
        snap["sale_draft"].withColumn("_undated", F.col("date").isNull()), ["_undated", "date", "id"], "seq").drop("_undated"))
    lines = cut_lineage(draft_lines(snap, drafts).join(drafts.select(F.col("id").alias("draft_id"), "seq"), "draft_id"))
    flags = lines.groupBy("seq").agg(
        F.max(F.col("product_id").isNull()).alias("bad_product"),
        F.max(F.coalesce(F.col("quantity") <= 0, F.lit(True))).alias("bad_quantity"),
        F.max(F.col("price_per_item").isNull()).alias("bad_price"))
    staff = snap["employee"].select(F.col("id").alias("e"), F.lit(True).alias("_known"))
    strangers = (drafts.select("seq", F.explode("employees_belong").alias("e")).where(~F.col("e").eqNullSafe(F.lit(NOBODY)))
                 .join(F.broadcast(staff), "e", "left").groupBy("seq").agg(F.max(F.col("_known").isNull()).alias("bad_staff")))
    clients = _known(snap, "client").withColumnRenamed("_id", "_client")
    bad = lambda c: F.coalesce(F.col(c), F.lit(False))
    judged = cut_lineage(
        drafts.join(clients, strip_spaces("customer_id") == F.col("_text"), "left").join(flags, "seq", "left")
        .join(strangers, "seq", "left").withColumn("typed_reason", first_failure(
            (F.col("_client").isNull(), "customer"), (bad("bad_product"), "product"), (bad("bad_quantity"), "quantity"),
            (bad("bad_price"), "price"), (bad("bad_staff"), "employee"))))
    turns = judged.where("typed_reason is null").select("seq", F.lit(True).alias("apply"))
    legs = lines.join(turns.select("seq"), "seq", "left_semi").select(
        "seq", "product_id", F.lit(STORE).alias("loc"), (-F.col("quantity")).alias("delta"), F.lit(True).alias("checked"),
        F.lit(0).alias("check_order"), F.lit("stock").alias("reason"))
    out = cut_lineage(judged.join(admit(legs, store_stock(snap), turns), "seq", "left").withColumn(
        "reason", F.coalesce("typed_reason", "reason")).withColumn("accepted", F.col("reason").isNull()))
    accepted = out.where("accepted")
    gone = lines.join(accepted.select("seq"), "seq", "left_semi")
    sold = (gone.groupBy("product_id").agg(F.count_distinct("seq").alias("drafts"), F.sum("quantity").alias("sold"))
            .join(snap["product"].select(F.col("id").alias("product_id"), "store_qt"), "product_id")
            .select("product_id", "drafts", "sold", (F.col("store_qt") - F.col("sold")).cast("bigint").alias("store_qt")))

    def build() -> dict[str, DataFrame | NewRows]:
        ordered = gone.groupBy("seq").agg(F.array_sort(F.collect_list(F.struct(
            "pos", "product_id", F.col("quantity").cast("int").alias("quantity"), "price_per_item", "description"))).alias("lines"))
        no_line = F.array().cast(ordered.schema["lines"].dataType)
        requests = accepted.join(ordered, "seq", "left").select(
            "seq", F.col("_client").alias("customer_id"), "date", "total_price", F.lit(None).cast(MONEY).alias("paid"),
            F.col("official").alias("sale_type"), "taxes_add", "reduction_add", "representative_name",
            "representative_number", "representative_email",
            F.transform(F.coalesce("lines", no_line), lambda x: x.dropFields("pos")).alias("lines"),
            F.filter("employees_belong", lambda e: e != NOBODY).alias("employees"))
        return sale_changes(snap, requests) | {
            "sale_draft": snap["sale_draft"].join(accepted.select("id"), "id", "left_anti")}

    return Posted(out.select("seq", F.col("id").alias("draft_id"), "accepted", "reason"), build, {"sold": sold})
