"""What the stored tables and their columns hold, kept with the data for those who query it."""

from __future__ import annotations

#: What one row of a table stands for, and what the table holds.
TABLES = {
    "stg_orders": ("order", "Order versions as extracted, under warehouse names."),
    "stg_products": ("product", "Product versions as extracted, deleted ones too."),
    "dim_dates": ("day", "One row per day, with weeks that begin on Sunday."),
    "dim_listing_events": ("event", "Kinds of change a listing version can bring."),
    "dim_options": ("option value", "Option values with the type each belongs to."),
    "dim_product": ("product", "Every stored version of every product."),
    "dim_stock_locations": ("stock location", "Warehouses and shops that hold stock."),
    "dim_stores": ("store", "Stores named by orders and products, with their active span."),
    "dim_taxons": ("category", "Categories with their ancestors, topmost first."),
    "dim_variants": ("variant", "The best version of every product variant."),
    "dim_vendor": ("vendor", "Vendors named by products, with their active span."),
    "dim_vendors": ("merchant", "Merchants as registered."),
    "dim_websites": ("storefront", "Storefronts and their settings."),
    "fct_listing": ("listing", "One row per listing version, with the change it brought."),
    "fct_orders_products": ("order", "Orders with the products of their store and vendor."),
}

#: Columns by their names; {} is what a row stands for.
COLUMNS = {
    "id": "Source id of the {}.", "name": "Name of the {}.", "code": "Short code of the {}.", "slug": "Name in web addresses.",
    "active": "Whether the {} is in use.", "is_active": "Whether the {} is in use.",
    "currency": "Currency of the {}'s prices.", "email": "Mail address of the {}.", "phone": "Phone number of the {}.",
    "phone1": "First phone number of the {}.", "address": "Postal address of the {}.", "domain": "Web domain of the {}.",
    "created_at": "When the {} was created.", "updated_at": "When the {} last changed.", "deleted_at": "When the {} was deleted; NULL while it lives.",
    "vendor_id": "Merchant that the {} belongs to.", "store_id": "Store that the {} belongs to.",
    "website_id": "Storefront that the {} belongs to.", "parent_id": "Source id of the {} above this one.",
    "tax_category_id": "How the {} is taxed.", "shipping_category_id": "How the {} is shipped.",
    "sku": "Stock keeping unit.", "barcode": "Bar code on the packaging.", "weight": "Weight; 0 if unknown.",
    "height": "Height; 0 if unknown.", "width": "Width; 0 if unknown.", "depth": "Depth; 0 if unknown.",
    "is_individual": "Whether the {} is a person.", "is_verified": "Whether the {}'s papers were checked.",
    "employee_count": "How many people work there.",
    "order_number": "Number the customer sees.", "product_name": "Name of the paired product.",
    "store_name": "Label of the store; orders and products carry only its id.", "store_region": "Region of the store, if known.",
    "store_status": "Whether the store still trades.", "first_activity_date": "First day with an order or product.",
    "last_activity_date": "Last day with an order or product.",
    "vendor_name": "Label of the vendor; products carry only its id.", "vendor_status": "Whether the vendor still sells.",
    "first_product_created_at": "When the vendor's first product was created.",
    "last_product_updated_at": "When one of the vendor's products last changed.",
    "taxon_name": "Name of the category.", "hierarchy_level": "Number of categories from the top down to this one.",
    "cat_level_1": "Name of the topmost category.", "is_root": "Whether no category is above.", "is_leaf": "Whether no category is below.",
    "event_type": "What changed: stock, price or the listing itself.", "event_action": "How it changed.", "action": "How it changed.",
    "date_actual": "The day.", "year_actual": "Its year.", "quarter_actual": "Its quarter, from 1.", "month_actual": "Its month, from 1.",
    "is_weekend": "Saturday or Sunday.", "is_weekday": "Monday to Friday.",
    "stock_quantity": "Units of the product on hand.", "price": "First price of the product; 0 without one.",
    "approved": "Whether the storefront accepted the listing.", "published": "Whether the seller shows the listing.",
    "has_stock": "Whether a unit is on hand.", "backfilled": "Whether a repair added the row after the regular load.",
    "option_value_code": "Short code of the option value.", "option_value_name": "Option value, such as a colour.",
    "option_value_presentation": "Option value as shoppers see it.", "option_value_position": "Place among the type's values.",
    "option_type_name": "What is chosen, such as the colour.", "option_type_presentation": "Option type as shoppers see it.",
    "option_type_position": "Place among the storefront's types.", "option_full_name": "Type and value in one label.",
    "option_full_presentation": "The label as shoppers see it.",
}

#: Meanings that differ in one table.
SPECIAL = {("fct_listing", "is_active"): "Both approved and published.",
           ("dim_dates", "date_nk"): "The day as a number, year first.",
           ("dim_vendors", "vendor_id"): "Source id of the merchant.",
           ("dim_listing_events", "id"): "Number of the kind of change.",
           ("dim_listing_events", "event_id"): "Key by which the listing fact names the kind of change."}

#: Other columns, by the end of the name; here {} is what stands before it.
ENDS = {"_sk": "Warehouse key of the {}.", "_nk": "Source id of the {}.", "_id": "Source id of the {}.",
        "_created_at": "When the {} was created.", "_updated_at": "When the {} last changed."}


def column_descriptions(table: str, names: list[str]) -> dict[str, str]:
    """A description for each of the table's columns whose meaning is known."""
    subject = TABLES[table][0]
    found = {}
    for name in names:
        ending = next((e for e in sorted(ENDS, key=len, reverse=True) if name.endswith(e)), None)
        if (table, name) in SPECIAL:
            found[name] = SPECIAL[table, name]
        elif name in COLUMNS:
            found[name] = COLUMNS[name].format(subject)
        elif ending:
            found[name] = ENDS[ending].format(name.removesuffix(ending).replace("_", " "))
    return found
