"""Master data batches: new parts and parties, client edits, guarded deletes, staff.

Names are unique ignoring case and accents.  Equality goes through the name collation
in joins and groupings; when a plain value is needed (to carry a name key into a
pandas replay) the key is represented by one member string of its collation group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.functions.text import clean_text, name_key, normalise_part_number, strip_spaces
from tradeledger.operators import lineage
from tradeledger.operators.admission import admit, components
from tradeledger.operators.posting import NewRows, Posted, allocate_ids, conform, first_failure
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot


def add_products(snap: Snapshot, requests: DataFrame) -> Posted:
    """Adds parts.  ``requests``: ``seq, part_number, replacement, description,
    subcategory_id, brand_id, attributes``.

    Part numbers are stripped and upper-cased.  Reasons, first failure wins:
    'part_number' (empty, or equal to an existing part's or an earlier accepted
    request's normalised part number); 'replaces' (the replaced part does not exist
    before the batch).  Accepted parts get ids above the existing ones in seq order,
    stock and reorder point 0, the family root of their predecessor (the smallest id on
    its chain), and a zero stock row in every existing warehouse.
    """
    p = snap["product"]
    existing = (p.select(normalise_part_number("part_number").alias("norm"))
                .where(F.col("norm").isNotNull()).distinct().withColumn("_taken", F.lit(True)))
    known = p.select(F.col("id").alias("replacement"), F.lit(True).alias("_rep"))
    req = (requests.withColumn("norm", normalise_part_number("part_number"))
           .join(existing, "norm", "left").join(known, "replacement", "left"))
    bad_pn = F.col("norm").isNull() | (F.col("norm") == "") | F.col("_taken").isNotNull()
    rep_ok = F.col("replacement").isNull() | F.col("_rep").isNotNull()
    firsts = req.where(~bad_pn & rep_ok).groupBy("norm").agg(F.min("seq").alias("_first"))
    req = req.join(firsts, "norm", "left")
    reason = first_failure(
        (bad_pn | (F.col("seq") > F.coalesce("_first", F.col("seq"))), "part_number"),
        (~rep_ok, "replaces"))
    out = cut_lineage(req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    with_ids = cut_lineage(allocate_ids(out.where("accepted"), p, "product_id"))
    computed = lineage.roots(p).withColumnRenamed("id", "replacement")
    rooted = (with_ids.join(computed, "replacement", "left")
              .withColumn("root_id", F.when(F.col("replacement").isNotNull(),
                                            F.coalesce("root_id", "replacement"))))
    rooted = cut_lineage(rooted)
    outcomes = (out.join(rooted.select("seq", "product_id", "root_id"), "seq", "left")
                .select("seq", "product_id", "accepted", "reason", "root_id"))

    def build() -> dict[str, DataFrame | NewRows]:
        new = rooted.select(
            F.col("product_id").alias("id"), "description", F.col("norm").alias("part_number"),
            F.lit(0).alias("store_qt"), F.lit("None").alias("store_loc"),
            F.lit(0).alias("preorder_level"), F.col("replacement").alias("replaces_id"),
            F.col("root_id").alias("root_replacement_id"), "subcategory_id", "brand_id",
            F.coalesce("attributes", F.create_map().cast("map<string,string>")).alias("attributes"))
        stamp = (rooted.where(F.col("replacement").isNotNull())
                 .groupBy(F.col("replacement").alias("id")).agg(F.min("root_id").alias("_root")))
        updated = (p.join(stamp, "id", "left")
                   .withColumn("root_replacement_id", F.coalesce("_root", "root_replacement_id"))
                   .select(*p.columns))
        # One row holding every warehouse id: the warehouse list is a small dimension.
        wh = snap["warehouse"].agg(F.collect_list("id").alias("_whs"))
        zero_rows = (new.select("id").crossJoin(F.broadcast(wh))
                     .select(F.col("id").alias("product_id"), F.explode("_whs").alias("warehouse_id"),
                             F.lit(0).alias("quantity"), F.lit(None).cast("string").alias("location")))
        return {
            "product": updated.unionByName(conform(new, "product")),
            "product_warehouse": NewRows(snap["product_warehouse"], conform(zero_rows, "product_warehouse")),
        }

    return Posted(outcomes, build)


def add_parties(snap: Snapshot, requests: DataFrame, role: str = "customer") -> Posted:
    """Adds customers (or suppliers).  ``requests``: ``seq, name, email, phone_number,
    address``.

    Contact fields are cleaned (empty becomes NULL, surrounding white space removed).
    Reasons: 'name' (cleaned name NULL or empty); 'duplicate' (equal, ignoring case and
    accents, to an existing client's cleaned name of any role or to an earlier accepted
    request).  Accepted parties get ids above the existing ones in seq order.
    """
    c = snap["client"]
    taken = (c.select(clean_text("name").alias("_n")).where(F.col("_n").isNotNull() & (F.col("_n") != ""))
             .select(name_key("_n").alias("k")).distinct().withColumn("_taken", F.lit(True)))
    req = (requests.withColumn("clean", clean_text("name"))
           .withColumn("k", name_key("clean")).join(taken, "k", "left"))
    bad_name = F.col("clean").isNull() | (F.col("clean") == "")
    firsts = req.where(~bad_name & F.col("_taken").isNull()).groupBy("k").agg(
        F.min("seq").alias("_first"))
    req = req.join(firsts, "k", "left")
    reason = first_failure(
        (bad_name, "name"),
        (F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first")), "duplicate"))
    out = cut_lineage(req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    with_ids = cut_lineage(allocate_ids(out.where("accepted"), c, "client_id"))
    outcomes = (out.join(with_ids.select("seq", "client_id"), "seq", "left")
                .select("seq", "client_id", F.col("clean").cast("string").alias("name"),
                        "accepted", "reason"))

    def build() -> dict[str, DataFrame | NewRows]:
        new = with_ids.select(F.col("client_id").alias("id"), F.col("clean").cast("string").alias("name"),
                              F.lit(role).alias("role"),
                              *[clean_text(x).alias(x) for x in ("email", "phone_number", "address")
                                if x in requests.columns])
        return {"client": NewRows(c, conform(new, "client"))}

    return Posted(outcomes, build)


_RENAME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("name_after", T.StringType()),
    T.StructField("email_after", T.StringType()), T.StructField("email_set", T.BooleanType()),
])


def _replay_renames(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replays one component of client edits in seq order."""
    count: dict = {}
    cur_key: dict = {}
    cur_name: dict = {}
    cur_email: dict = {}
    for r in pdf[pdf["kind"] == "key"].itertuples(index=False):
        count[r.key] = int(r.cnt)
    for r in pdf[pdf["kind"] == "client"].itertuples(index=False):
        cur_key[r.client_id] = None if pd.isna(r.key) else r.key
        cur_name[r.client_id] = None if pd.isna(r.name) else r.name
        cur_email[r.client_id] = None if pd.isna(r.email) else r.email
    rows = []
    for r in pdf[pdf["kind"] == "req"].sort_values("seq").itertuples(index=False):
        c = r.client_id
        if not r.known:
            rows.append((r.seq, False, "unknown", None, None, False))
            continue
        if pd.isna(r.name):
            rows.append((r.seq, False, "name", cur_name.get(c), None, False))
            continue
        n = r.key
        others = count.get(n, 0) - (1 if cur_key.get(c) == n else 0)
        if others > 0:
            rows.append((r.seq, False, "duplicate", cur_name.get(c), None, False))
            continue
        old = cur_key.get(c)
        if old != n:
            if old is not None:
                count[old] = count.get(old, 0) - 1
            count[n] = count.get(n, 0) + 1
            cur_key[c] = n
        cur_name[c] = r.name
        email_set = not pd.isna(r.email)
        if email_set:
            cur_email[c] = None if r.email == "" else r.email
        rows.append((r.seq, True, None, r.name, cur_email.get(c), email_set))
    return pd.DataFrame(rows, columns=["seq", "accepted", "reason", "name_after", "email_after",
                                       "email_set"])


def _clean_name(col):
    """Surrounding white space removed; an empty result becomes NULL."""
    return F.nullif(strip_spaces(col), F.lit(""))


def update_clients(snap: Snapshot, requests: DataFrame) -> Posted:
    """Applies client renames and contact edits.  ``requests``: ``seq, id, name, email``.

    Names are cleaned (surrounding white space removed, empty becomes NULL) and must not
    equal, ignoring case and accents, the name another client holds at that point: a
    rename earlier in the batch can free a name.  Reasons: 'unknown', 'name' (cleaned
    name NULL), 'duplicate'.  An accepted request overwrites the name and, when given,
    the email ('' stored as NULL).

    Requests interact only through the clients and names they touch, so they are split
    into connected components over those and each component is replayed in seq order.
    """
    c = snap["client"]
    req = (requests.withColumn("clean", _clean_name(F.col("name")))
           .join(c.select(F.col("id"), F.lit(True).alias("known")), "id", "left")
           .withColumn("known", F.coalesce("known", F.lit(False)))).cache()
    names = (c.select(F.col("id").alias("client_id"), F.col("name"), F.col("email"),
                      _clean_name(F.col("name")).alias("clean"))
             .withColumn("k", name_key("clean")))
    # One plain member string represents each collation group of names.
    all_keys = names.select("k", "clean").unionByName(req.select(name_key("clean").alias("k"), "clean"))
    reps = (all_keys.where(F.col("k").isNotNull()).groupBy("k")
            .agg(F.min(F.col("clean").cast("string")).alias("key")))
    names = names.join(reps, "k", "left")
    req = req.withColumn("k", name_key("clean")).join(reps, "k", "left")
    edges = (req.select("seq", F.col("id").alias("product_id"), F.lit("client").alias("loc"))
             .unionByName(req.where(F.col("key").isNotNull())
                          .select("seq", F.xxhash64("key").alias("product_id"), F.lit("name").alias("loc")))
             .unionByName(req.join(names.select(F.col("client_id").alias("id"), F.col("key").alias("old")), "id")
                          .where(F.col("old").isNotNull())
                          .select("seq", F.xxhash64("old").alias("product_id"), F.lit("name").alias("loc"))))
    labels = components(edges)
    req_rows = req.join(labels, "seq").select(
        "comp", F.lit("req").alias("kind"), "seq", F.col("id").alias("client_id"), "key",
        F.col("clean").cast("string").alias("name"), "email", "known",
        F.lit(None).cast("bigint").alias("cnt"))
    comp_clients = req_rows.where("known").select("comp", "client_id").distinct()
    client_rows = comp_clients.join(names, "client_id").select(
        "comp", F.lit("client").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "client_id",
        "key", "name", "email", F.lit(None).cast("boolean").alias("known"),
        F.lit(None).cast("bigint").alias("cnt"))
    held = names.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))
    comp_keys = (req_rows.where(F.col("key").isNotNull()).select("comp", "key")
                 .unionByName(client_rows.where(F.col("key").isNotNull()).select("comp", "key")).distinct())
    key_rows = comp_keys.join(held, "key", "left").select(
        "comp", F.lit("key").alias("kind"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("client_id"), "key", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("boolean").alias("known"),
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    replay = (req_rows.unionByName(client_rows).unionByName(key_rows)
              .groupBy("comp").applyInPandas(_replay_renames, _RENAME_SCHEMA))
    out = cut_lineage(req.select("seq", F.col("id").alias("client_id")).join(replay, "seq"))
    outcomes = out.select("seq", "client_id", "accepted", "reason", "name_after")

    def build() -> dict[str, DataFrame | NewRows]:
        last = (out.where("accepted").groupBy("client_id")
                .agg(F.max_by(F.struct("name_after", "email_after", "email_set"), "seq").alias("_v")))
        changed = c.join(last.withColumnRenamed("client_id", "id"), "id", "left")
        updated = (changed
                   .withColumn("email", F.when(F.col("_v").isNotNull(), F.col("_v.email_after"))
                               .otherwise(F.col("email")))
                   .withColumn("name", F.coalesce(F.col("_v.name_after"), F.col("name")))
                   .select(*c.columns))
        return {"client": updated}

    return Posted(outcomes, build)


def delete_unreferenced(snap: Snapshot, requests: DataFrame) -> Posted:
    """Deletes clients, products and warehouses nothing refers to.

    ``requests``: ``kind ('client', 'product' or 'warehouse'), id``.  References are
    checked as they stood before the batch: a client is referenced by any sale
    (cancelled too), purchase or payment; a product by any sale or purchase line,
    transfer, or another product's ``replaces_id``; a warehouse by any stock row, zero
    quantities included.  Stock rows of deleted products go with them.
    """
    def ref(df: DataFrame, col: str, kind: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).select(F.lit(kind).alias("kind"), F.col(col).alias("id"))

    p = snap["product"]
    refs = (ref(snap["sale"], "customer_id", "client")
            .unionByName(ref(snap["purchase"], "supplier_id", "client"))
            .unionByName(ref(snap["payment_customer"], "customer_id", "client"))
            .unionByName(ref(snap["payment_supplier"], "supplier_id", "client"))
            .unionByName(ref(snap["order_customer"], "product_id", "product"))
            .unionByName(ref(snap["order_supplier"], "product_id", "product"))
            .unionByName(ref(snap["reallocation"], "product_id", "product"))
            .unionByName(ref(p.where(F.col("replaces_id") != F.col("id")), "replaces_id", "product"))
            .unionByName(ref(snap["product_warehouse"], "warehouse_id", "warehouse"))
            .distinct().withColumn("_ref", F.lit(True)))
    existing = (snap["client"].select(F.lit("client").alias("kind"), "id")
                .unionByName(p.select(F.lit("product").alias("kind"), "id"))
                .unionByName(snap["warehouse"].select(F.lit("warehouse").alias("kind"), "id"))
                .withColumn("_known", F.lit(True)))
    req = requests.select("kind", "id").distinct()
    out = cut_lineage(req.join(existing, ["kind", "id"], "left").join(refs, ["kind", "id"], "left")
           .withColumn("reason", first_failure((F.col("_known").isNull(), "unknown"),
                                               (F.col("_ref").isNotNull(), "referenced")))
           .select("kind", "id", F.col("reason").isNull().alias("deleted"), "reason"))

    def build() -> dict[str, DataFrame | NewRows]:
        gone = out.where("deleted")

        def drop(df: DataFrame, kind: str, col: str = "id") -> DataFrame:
            ids = gone.where(F.col("kind") == kind).select(F.col("id").alias(col))
            return df.join(ids, col, "left_anti")

        return {
            "client": drop(snap["client"], "client"),
            "product": drop(p, "product"),
            "warehouse": drop(snap["warehouse"], "warehouse"),
            "product_warehouse": drop(drop(snap["product_warehouse"], "product", "product_id"),
                                      "warehouse", "warehouse_id"),
        }

    return Posted(out, build)


def delete_employees(snap: Snapshot, employee_ids: DataFrame) -> Posted:
    """Removes staff members' links to sales; the sales stay.

    Per requested id: links removed, and the number of sales left with no staff at all
    (the same on every row).
    """
    ids = employee_ids.select("employee_id").distinct().withColumn("_req", F.lit(True))
    links = snap["sale_employee_association"].join(ids, "employee_id", "left")
    removed = links.where("_req").groupBy("employee_id").agg(F.count(F.lit(1)).alias("links_removed"))
    orphaned = (links.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.count("_req").alias("r"))
                .where(F.col("n") == F.col("r"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("sales_left_without_staff")))
    out = (ids.join(removed, "employee_id", "left")
           .select("employee_id", F.coalesce("links_removed", F.lit(0)).cast("bigint")
                   .alias("links_removed"))
           .crossJoin(F.broadcast(orphaned)))
    kept = links.where(F.col("_req").isNull()).drop("_req")
    return Posted(out, {"sale_employee_association": kept})


def update_names(snap: Snapshot, table: str, requests: DataFrame) -> Posted:
    """Gives products new part numbers, or warehouses new names.  ``requests``: ``seq, id, value``, one for each id.

    Values lose outer white space, and part numbers are upper-cased.  Reasons: 'name' (NULL or
    empty), 'duplicate' (another row holds the value after earlier accepted requests; warehouse
    names also compare ignoring case and accents).

    A name is like a shelf with room for one: its holders take the room, a rename needs it at the
    new name and gives it back at the old one.  So the rules of stock admission decide the batch,
    however long the chains are along which names are passed on.
    """
    column = {"product": "part_number", "warehouse": "name"}[table]
    clean = normalise_part_number if table == "product" else strip_spaces
    key = (lambda c: c) if table == "product" else name_key
    rows = snap[table].select("id", F.col(column).alias("stored"), F.nullif(clean(column), F.lit("")).alias("value"))
    asked = requests.select("seq", "id", F.nullif(clean("value"), F.lit("")).alias("value"))
    # One plain text stands for all that compare as equal.
    texts = rows.select("value").unionByName(asked.select("value")).where("value is not null")
    label = texts.groupBy(key(F.col("value")).alias("k")).agg(F.min(F.col("value").cast("string")).alias("loc"))
    named = lambda df, out: df.withColumn("k", key(F.col("value"))).join(label, "k", "left").drop("k").withColumnRenamed("loc", out)
    held = cut_lineage(named(rows, "old"))
    req = cut_lineage(named(asked, "new").join(held.select("id", "stored", "old"), "id"))
    place = F.lit(0).cast("bigint").alias("product_id")
    room = held.where("old is not null").groupBy(F.col("old").alias("loc")).agg((1 - F.count(F.lit(1))).alias("avail")).select(place, "loc", "avail")
    same = F.col("old").eqNullSafe(F.col("new"))
    leg = lambda df, loc, delta, checked: df.select("seq", place, F.col(loc).alias("loc"), delta.cast("bigint").alias("delta"),
                                                    F.lit(checked).alias("checked"), F.lit(0).alias("check_order"), F.lit("duplicate").alias("reason"))
    valid = req.where("new is not null")
    legs = leg(valid, "new", F.when(same, 0).otherwise(-1), True).unionByName(
        leg(valid.where(~same & F.col("old").isNotNull()), "old", F.lit(1), False))
    free = valid.select(place, F.col("new").alias("loc"), F.lit(1).cast("bigint").alias("avail")).distinct().join(room, "loc", "left_anti")
    decisions = admit(legs, room.unionByName(free.select(room.columns)), valid.select("seq", F.lit(True).alias("apply")))
    out = cut_lineage(req.join(decisions, "seq", "left").withColumn(
        "reason", F.when(F.col("new").isNull(), "name").otherwise(F.col("reason"))).select(
        F.lit(table).alias("kind"), "seq", "id", F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), F.col("value")).otherwise(F.col("stored")).alias("value_after")))
    whole = snap[table]
    after = out.where("accepted").select("id", "value_after")
    return Posted(out, lambda: {table: whole.join(after, "id", "left").withColumn(
        column, F.coalesce("value_after", column)).select(*whole.columns)})
