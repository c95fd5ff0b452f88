"""Declared layouts of the three entities.

Each entity is a list of (raw export name, stored column name, Spark type).
CSV exports bind fields by position in this order; JSON exports bind by the
exact raw key. Stored names are what the warehouse tables use.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, B, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

# Customer export fields, in export order (raw JSON key, stored name, type).
CUSTOMER_FIELDS = [
    ("Customer ID", "customer_id", S),
    ("Last Used Platform", "last_used_platform", S),
    ("Is Blocked", "is_blocked", B),
    ("Created At", "created_at", S),
    ("Language", "language", S),
    ("Outstanding Amount", "outstanding_amount", D),
    ("Loyalty Points", "loyalty_points", I),
    ("Number of employees", "number_of_employees", I),
]

# Order export fields, in CSV column order (raw header, stored name, type).
ORDER_FIELDS = [
    ("Order ID", "order_id", S),
    ("Order Status", "order_status", S),
    ("Category Name", "category_name", S),
    ("SKU", "sku", S),
    ("Customization Group", "customization_group", S),
    ("Customization Option", "customization_option", S),
    ("Quantity", "quantity", I),
    ("Unit Price", "unit_price", D),
    ("Cost Price", "cost_price", D),
    ("Total Cost Price", "total_cost_price", D),
    ("Total Price", "total_price", D),
    ("Order Total", "order_total", D),
    ("Sub Total", "sub_total", D),
    ("Tax", "tax", D),
    ("Delivery Charge", "delivery_charge", D),
    ("Tip", "tip", D),
    ("Discount", "discount", D),
    ("Remaining Balance", "remaining_balance", D),
    ("Payment Method", "payment_method", S),
    ("Additional Charge", "additional_charge", D),
    ("Taxable Amount", "taxable_amount", D),
    ("Transaction ID", "transaction_id", S),
    ("Currency Symbol", "currency_symbol", S),
    ("Transaction Status", "transaction_status", S),
    ("Promo Code", "promo_code", S),
    ("Customer ID", "customer_id", S),
    ("Merchant ID", "merchant_id", S),
    ("Description", "description", S),
    ("Distance (in km)", "distance_in_km", D),
    ("Order Time", "order_time", TS),
    ("Pickup Time", "pickup_time", TS),
    ("Delivery Time", "delivery_time", TS),
    ("Ratings", "ratings", I),
    ("Reviews", "reviews", S),
    ("Merchant Earning", "merchant_earning", D),
    ("Commission Amount", "commission_amount", D),
    ("Commission Payout Status", "commission_payout_status", S),
    ("Order Preparation Time", "order_preparation_time", I),
    ("Debt Amount", "debt_amount", D),
    ("Redeemed Loyalty Points", "redeemed_loyalty_points", I),
    ("Consumed Loyalty Points", "consumed_loyalty_points", I),
    ("Cancellation Reason", "cancellation_reason", S),
    ("Flat Discount", "flat_discount", D),
    ("Checkout Template Name", "checkout_template_name", S),
    ("Checkout Template Value", "checkout_template_value", S),
]

# Delivery export fields, in CSV column order (raw header, stored name, type).
DELIVERY_FIELDS = [
    ("Task_ID", "task_id", S),
    ("Order_ID", "order_id", S),
    ("Relationship", "relationship", S),
    ("Team_Name", "team_name", S),
    ("Task_Type", "task_type", S),
    ("Notes", "notes", S),
    ("Agent_ID", "agent_id", S),
    ("Agent_Name", "agent_name", S),
    ("Distance(m)", "distance_m", D),
    ("Total_Time_Taken(min)", "total_time_taken_min", D),
    ("Task_Status", "task_status", S),
    ("Ref_Images", "ref_images", S),
    ("Rating", "rating", I),
    ("Review", "review", S),
    ("Latitude", "latitude", D),
    ("Longitude", "longitude", D),
    ("Tags", "tags", S),
    ("Promo_Applied", "promo_applied", S),
    ("Custom_Template_ID", "custom_template_id", S),
    ("Task_Details_QTY", "task_details_qty", I),
    ("Task_Details_AMOUNT", "task_details_amount", D),
    ("Special_Instructions", "special_instructions", S),
    ("Tip", "tip", D),
    ("Delivery_Charges", "delivery_charges", D),
    ("Discount", "discount", D),
    ("Subtotal", "subtotal", D),
    ("Payment_Type", "payment_type", S),
    ("Task_Category", "task_category", S),
    ("Earning", "earning", D),
    ("Pricing", "pricing", S),
]

# Customer attributes copied onto orders and deliveries at load time, in this order.
CUSTOMER_ATTRIBUTES = ["created_at", "last_used_platform", "loyalty_points", "is_blocked"]

# Customer columns the customer definition declares as required (never null).
REQUIRED_CUSTOMER_FIELDS = [
    "customer_id", "last_used_platform", "is_blocked", "created_at",
    "language", "outstanding_amount", "loyalty_points",
]

ENTITIES = ("customers", "orders", "deliveries")


def struct_of(fields, with_market: bool = False, attributes: bool = False) -> T.StructType:
    """StructType of the stored columns of an entity, optionally with market and attributes."""
    cols = [T.StructField(name, typ, True) for _, name, typ in fields]
    if with_market:
        cols.append(T.StructField("market", I, True))
    if attributes:
        cols += [T.StructField(n, t, True) for n, t in
                 (("created_at", S), ("last_used_platform", S), ("loyalty_points", I), ("is_blocked", B))]
    return T.StructType(cols)


def names(fields) -> list[str]:
    return [name for _, name, _ in fields]


CUSTOMER_SCHEMA = struct_of(CUSTOMER_FIELDS, with_market=True)
ORDER_SCHEMA = struct_of(ORDER_FIELDS, with_market=True)
DELIVERY_SCHEMA = struct_of(DELIVERY_FIELDS, with_market=True)
ENRICHED_ORDER_SCHEMA = struct_of(ORDER_FIELDS, with_market=True, attributes=True)
ENRICHED_DELIVERY_SCHEMA = struct_of(DELIVERY_FIELDS, with_market=True, attributes=True)

# Warehouse table name for each entity.
TABLE_OF_ENTITY = {"customers": "customer_records", "orders": "order_lines", "deliveries": "delivery_tasks"}
FIELDS_OF_ENTITY = {"customers": CUSTOMER_FIELDS, "orders": ORDER_FIELDS, "deliveries": DELIVERY_FIELDS}
