"""Staff, catalogue lists and the categories that suppliers deal in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.text import clean_text, contains_ci_ai, name_key
from tradeledger.operators.ledger import balances, money
from tradeledger.operators.posting import NewRows, Posted, allocate_ids, conform, first_failure
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot

DAY = "yyyy-MM-dd"


def employee_directory(snap: Snapshot, keyword: str = "") -> DataFrame:
    """Staff whose full name contains the keyword, ignoring case and accents, with their first day as text."""
    return snap["employee"].where(contains_ci_ai("fullname", keyword)).withColumn(
        "employment_date", F.date_format("employment_date", DAY))


def add_employees(snap: Snapshot, requests: DataFrame) -> Posted:
    """Adds staff.  ``requests``: ``seq`` and the columns of an employee but the id, all as typed text.

    Reasons: 'fullname' and 'title' (missing), 'employment_date' (given, but no day such as
    2024-03-31), 'salary' (given, but no whole number).  Two people may share a name.
    """
    clean = {c: F.nullif(clean_text(c), F.lit("")) for c in requests.columns if c != "seq"}
    typed = requests.withColumns(clean)
    day = F.when(F.col("employment_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("employment_date").try_cast("date"))
    parsed = {"employment_date": day.cast("timestamp_ntz"),
              **{c: F.col(c).try_cast("int") for c in ("fixed_salary", "variable_salary")}}
    lost = lambda c: F.col(c).isNotNull() & parsed[c].isNull()
    out = cut_lineage(typed.withColumn("reason", first_failure(
        (F.col("fullname").isNull(), "fullname"), (F.col("title").isNull(), "title"),
        (lost("employment_date"), "employment_date"), (lost("fixed_salary") | lost("variable_salary"), "salary")))
        .withColumn("accepted", F.col("reason").isNull()).withColumns(parsed).withColumn("is_employee", F.lit(True)))
    new = cut_lineage(allocate_ids(out.where("accepted"), snap["employee"], "id"))
    outcomes = out.select("seq", "accepted", "reason").join(
        new.select("seq", F.col("id").alias("employee_id")), "seq", "left").select("seq", "employee_id", "accepted", "reason")
    return Posted(outcomes, {"employee": NewRows(snap["employee"], conform(new, "employee"))})


def subcategories(snap: Snapshot, category_ids: list[int] | None = None) -> DataFrame:
    """Subcategories of the given categories, or all, with the category's name."""
    lists = snap["dimension"]
    rows = lists.where("kind = 'subcategory'")
    if category_ids is not None:
        rows = rows.where(F.col("category_id").isin(category_ids))
    names = lists.where("kind = 'category'").select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return rows.select("id", "name", "category_id").join(names, "category_id", "left").select("id", "name", "category_id", "category")


def add_dimension(snap: Snapshot, requests: DataFrame) -> Posted:
    """Adds brands, categories, subcategories and warehouses.  ``requests``: ``seq, kind, name, category_id``.

    Reasons: 'kind' (none of these), 'name' (missing), 'category' (a subcategory's is unknown),
    'duplicate' (the kind has that name, ignoring case and accents, or an earlier accepted request
    took it).  New ids follow the existing ones of their kind in seq order.
    """
    kinds = ("brand", "category", "subcategory", "warehouse")
    lists = snap["dimension"]
    held = lists.select("kind", "id", "name").unionByName(snap["warehouse"].select(F.lit("warehouse").alias("kind"), "id", "name"))
    taken = held.select("kind", name_key(clean_text("name")).alias("k")).distinct().withColumn("_taken", F.lit(True))
    categories = lists.where("kind = 'category'").select(F.col("id").alias("category_id"), F.lit(True).alias("_category"))
    req = (requests.withColumn("name", F.nullif(clean_text("name"), F.lit(""))).withColumn("k", name_key("name"))
           .join(taken, ["kind", "k"], "left").join(categories, "category_id", "left")
           .withColumn("reason", first_failure(
               (~F.coalesce(F.col("kind").isin(*kinds), F.lit(False)), "kind"), (F.col("name").isNull(), "name"),
               ((F.col("kind") == "subcategory") & F.col("_category").isNull(), "category"),
               (F.col("_taken").isNotNull(), "duplicate"))))
    first = req.where("reason is null").groupBy("kind", "k").agg(F.min("seq").alias("_first"))
    out = cut_lineage(req.join(first, ["kind", "k"], "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("seq") > F.col("_first")), "duplicate").otherwise(F.col("reason")))
        .withColumn("accepted", F.col("reason").isNull()).select("seq", "kind", "name", "category_id", "accepted", "reason"))
    new = None
    for kind in kinds:
        part = allocate_ids(out.where(F.col("accepted") & (F.col("kind") == kind)), held.where(F.col("kind") == kind), "id")
        new = part if new is None else new.unionByName(part)
    new = cut_lineage(new)
    outcomes = out.join(new.select("seq", "id"), "seq", "left").select("seq", "kind", "id", "name", "accepted", "reason")
    return Posted(outcomes, {
        "dimension": NewRows(lists, conform(new.where("kind <> 'warehouse'").withColumn(
            "category_id", F.when(F.col("kind") == "subcategory", F.col("category_id"))), "dimension")),
        "warehouse": NewRows(snap["warehouse"], conform(new.where("kind = 'warehouse'"), "warehouse"))})


def supplier_categories(snap: Snapshot) -> DataFrame:
    """``(supplier_id, category_ids, categories)``: what each supplier is listed under, by id."""
    lists = snap["dimension"]
    names = lists.where("kind = 'category'").select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    pairs = lists.where("kind = 'supplier_category' and supplier_id is not null").select("supplier_id", "category_id").distinct()
    listed = pairs.join(F.broadcast(names), "category_id").groupBy("supplier_id").agg(
        F.array_sort(F.collect_list(F.struct("category_id", "category"))).alias("_c"))
    return listed.select("supplier_id", F.col("_c.category_id").alias("category_ids"), F.col("_c.category").alias("categories"))


def supplier_category_filter(snap: Snapshot, category_id: int) -> DataFrame:
    """Balances of the suppliers that are listed under a category, with all their categories' names."""
    listed = supplier_categories(snap).where(F.array_contains("category_ids", category_id))
    return balances(snap, "supplier").join(listed.select(F.col("supplier_id").alias("id"), "categories"), "id")


def supplier_category_review(snap: Snapshot) -> DataFrame:
    """Categories that each supplier is listed under or delivers, with what was bought in them."""
    lists = snap["dimension"]
    places = lists.where("kind = 'subcategory'").select(F.col("id").alias("subcategory_id"), "category_id")
    parts = snap["product"].select(F.col("id").alias("product_id"), "subcategory_id").join(
        F.broadcast(places), "subcategory_id").select("product_id", "category_id")
    bought = (snap["order_supplier"].where("supplier_id is not null").join(parts, "product_id")
              .where("category_id is not null").groupBy("supplier_id", "category_id").agg(
                  F.count_distinct("product_id").alias("parts"),
                  F.sum(F.col("quantity") * F.col("price_per_item")).alias("spent"), F.max("date").alias("last_bought")))
    listed = lists.where("kind = 'supplier_category' and supplier_id is not null and category_id is not null").select(
        "supplier_id", "category_id", F.lit(True).alias("listed")).distinct()
    names = lists.where("kind = 'category'").select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (listed.join(bought, ["supplier_id", "category_id"], "full").join(F.broadcast(names), "category_id", "left")
            .join(snap["client"].select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier")), "supplier_id", "left")
            .select("supplier_id", "supplier", "category_id", "category", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("parts", F.lit(0)).alias("parts"), money(F.coalesce("spent", F.lit(0))).alias("spent"), "last_bought"))
