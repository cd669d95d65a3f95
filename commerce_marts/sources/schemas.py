"""Declared schemas of the raw replicated tables.

Ids, counts, positions and other integers are ``bigint``; money and sizes
``decimal(38,9)``; flags ``boolean``; times UTC wall time without zone
(``timestamp_ntz``); everything else ``string``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DecimalType(38, 9)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS = _schema(
    ("id", L), ("product_id", L), ("website_id", L), ("approved", B), ("published", B),
    ("created_at", TS), ("updated_at", TS), ("_airbyte_extracted_at", TS))

LISTINGS_TAXONS = _schema(("listing_id", L), ("taxon_id", L))

PRODUCTS = _schema(
    ("id", L), ("code", S), ("name", S), ("slug", S), ("unit", S), ("title", S),
    ("active", B), ("featured", B), ("store_id", L), ("condition", S), ("gift_card", B),
    ("vendor_id", L), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
    ("product_cat", S), ("available_on", TS), ("available_until", TS),
    ("cancel_duration", L), ("tax_category_id", L), ("shipping_category_id", L),
    ("description", S), ("_airbyte_extracted_at", TS))

VARIANTS = _schema(
    ("id", L), ("product_id", L), ("sku", S), ("barcode", S), ("weight", D),
    ("height", D), ("width", D), ("depth", D), ("updated_at", TS), ("deleted_at", TS),
    ("_airbyte_extracted_at", TS))

STOCK_ITEMS = _schema(
    ("id", L), ("variant_id", L), ("stock_location_id", L), ("count_on_hand", L),
    ("backorderable", B), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS))

PRICES = _schema(
    ("id", L), ("variant_id", L), ("amount", D), ("currency", S), ("created_at", TS),
    ("updated_at", TS), ("deleted_at", TS))

TAXONS = _schema(
    ("id", L), ("parent_id", L), ("position", L), ("name", S), ("permalink", S),
    ("created_at", TS), ("updated_at", TS))

SHOP_ORDERS = _schema(
    ("id", L), ("number", S), ("email", S), ("state", S), ("channel", S), ("user_id", L),
    ("store_id", L), ("vendor_id", L), ("total", D), ("item_total", D), ("item_count", L),
    ("promo_total", D), ("payment_total", D), ("shipment_total", D),
    ("included_tax_total", D), ("additional_tax_total", D), ("payment_state", S),
    ("shipment_state", S), ("created_at", TS), ("updated_at", TS), ("completed_at", TS),
    ("canceled_at", TS), ("_airbyte_extracted_at", TS))

MERCHANTS = _schema(
    ("id", L), ("name", S), ("address", S), ("phone", S), ("email", S), ("created_at", TS),
    ("updated_at", TS), ("register", S), ("vat", B), ("ebarimt_type", S), ("data", S),
    ("name_en", S), ("website", S), ("parent_id", L), ("manager", S),
    ("note1", S), ("note2", S), ("note3", S), ("note4", S), ("note5", S), ("note6", S),
    ("note7", S), ("note8", S), ("category", S), ("is_verified", B),
    ("is_city_tax_payer", B), ("is_individual", B), ("employee_count", L),
    ("description", S), ("country_id", L), ("state_id", L), ("district_id", L),
    ("quarter_id", L), ("zip_id", L), ("impressions_count", L), ("pos", B),
    ("currency", S), ("personal_number", S), ("tax_number", S))

STOCK_LOCATIONS = _schema(
    ("id", L), ("name", S), ("code", S), ("admin_name", S), ("vendor_id", L),
    ("created_at", TS), ("updated_at", TS), ("address1", S), ("address2", S), ("city", S),
    ("state_id", L), ("state_name", S), ("country_id", L), ("zipcode", S), ("phone", S),
    ("active", B), ("time_sheets", S), ("backorderable_default", B),
    ("propagate_all_variants", B), ("store_location_id", L), ("position", L))

WEBSITES = _schema(
    ("id", L), ("vendor_id", L), ("parent_id", L), ("cancel_hour", L),
    ("shipment_hours", L), ("sms_fee", L), ("sms_delay", L), ("bonus", D),
    ("commission", D), ("min_cart_amount", D), ("listing_bonus", D),
    ("order_cancellation_fee", D), ("is_active", B), ("group", B), ("wallet", B),
    ("coupon", B), ("gift_card", B), ("ticket", B), ("candy", B), ("leasing", B),
    ("ebarimt", B), ("auto_ebarimt", B), ("show_user", B), ("auto_accept_merchants", B),
    ("auto_accept_business_clients", B), ("use_custom_prototypes", B), ("use_wallet", B),
    ("use_alternate_password", B), ("use_delivery_code", B), ("name", S), ("domain", S),
    ("sms_from", S), ("email_from", S), ("index", S), ("version", S),
    ("category_header", S), ("phone1", S), ("phone2", S), ("email", S), ("address", S),
    ("copyright_text", S), ("white_content_type", S), ("search_suggestion", S),
    ("alternate_domain", S), ("lease_account", S), ("lease_name", S), ("currency", S),
    ("payment_guide_text", S), ("payment_account_data", S), ("delivery_until", S),
    ("vat_register", S), ("vat_secret", S), ("vat_group", S), ("vat_district", S),
    ("order_cancellation_base", S), ("preferences", S), ("created_at", TS),
    ("updated_at", TS))

# Option vocabularies (value and type). Only the option dimension reads them, so a
# source without them can still build the rest.
OPTION_TYPES = _schema(
    ("id", L), ("name", S), ("presentation", S), ("position", L), ("website_id", L),
    ("created_at", TS), ("updated_at", TS))

OPTION_VALUES = _schema(
    ("id", L), ("option_type_id", L), ("code", S), ("name", S), ("presentation", S),
    ("position", L), ("created_at", TS), ("updated_at", TS))

RAW_TABLES: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "listings_taxons": LISTINGS_TAXONS,
    "products": PRODUCTS,
    "variants": VARIANTS,
    "stock_items": STOCK_ITEMS,
    "prices": PRICES,
    "taxons": TAXONS,
    "shop_orders": SHOP_ORDERS,
    "merchants": MERCHANTS,
    "stock_locations": STOCK_LOCATIONS,
    "websites": WEBSITES,
}

# Column holding each raw table's row id (checked for NULLs before a build).
ID_COLUMNS = {name: ("listing_id" if name == "listings_taxons" else "id")
              for name in RAW_TABLES}
