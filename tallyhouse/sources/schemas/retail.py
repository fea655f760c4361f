"""National store chain schema: fourteen tables covering geography, sales, inventory and promotions."""

from tallyhouse import labels
from tallyhouse.sources.table import StorageLayout, Table, optional, required

REGIONS = Table(
    "regions",
    required("region_id", "bigint"),
    required("region_name", "string", width=40),
    required("region_type", "string", width=20),
    required("is_capital_area", "tinyint", values=(0, 1)),
)

DISTRICTS = Table(
    "districts",
    required("district_id", "bigint"),
    required("region_id", "bigint", parent="regions"),
    required("district_name", "string", width=60),
    required("pop_band", "string", width=10),
)

STORES = Table(
    "stores",
    required("store_id", "bigint"),
    required("district_id", "bigint", parent="districts"),
    required("store_name", "string", width=80),
    required("store_format", "string", width=20),
    required("opened_at", "date"),
    required("gross_area_m2", "int"),
)

FLOORS = Table(
    "floors",
    required("floor_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("floor_label", "string", width=10),
    required("floor_theme", "string", width=40),
)

DEPARTMENTS = Table(
    "departments",
    required("department_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("floor_id", "bigint", parent="floors"),
    required("dept_name", "string", width=60),
    required("dept_category", "string", width=30, values=labels.DEPARTMENT_CATEGORIES),
)

TENANTS = Table(
    "tenants",
    required("tenant_id", "bigint"),
    required("department_id", "bigint", parent="departments"),
    required("store_id", "bigint", parent="stores"),
    required("brand_name", "string", width=80),
    required("brand_tier", "string", width=20),
    required("contract_type", "string", width=20),
    required("commission_rate", "decimal(5,2)"),
)

PRODUCTS = Table(
    "products",
    required("product_id", "bigint"),
    required("tenant_id", "bigint", parent="tenants"),
    required("store_id", "bigint", parent="stores"),
    required("dept_category", "string", width=30, values=labels.DEPARTMENT_CATEGORIES),
    required("product_name", "string", width=120),
    required("category", "string", width=40),
    required("unit_price", "decimal(12,2)"),
    required("cost", "decimal(12,2)"),
)

EMPLOYEES = Table(
    "employees",
    required("employee_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("department_id", "bigint", parent="departments"),
    required("emp_name", "string", width=60),
    required("role", "string", width=20),
    required("employment_type", "string", width=20),
    required("hire_date", "date"),
    required("monthly_salary", "decimal(12,2)"),
)

MEMBERS = Table(
    "members",
    required("member_id", "bigint"),
    required("grade", "string", width=20),
    required("home_region_id", "bigint", parent="regions"),
    required("birth_year", "smallint"),
    required("gender", "string", width=1, values=labels.GENDERS),
    required("joined_at", "date"),
    required("marketing_opt_in", "tinyint", values=(0, 1)),
)

VISITS = Table(
    "visits",
    required("visit_id", "bigint"),
    required("member_id", "bigint", parent="members"),
    required("store_id", "bigint", parent="stores"),
    required("visited_at", "timestamp_ntz"),
    required("dwell_min", "int"),
    required("channel", "string", width=20),
    filing=StorageLayout(month_of="visited_at"),
)

SALES = Table(
    "sales",
    required("sale_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("tenant_id", "bigint", parent="tenants"),
    optional("member_id", "bigint", parent="members"),
    required("employee_id", "bigint", parent="employees"),
    required("sold_at", "timestamp_ntz"),
    required("payment_method", "string", width=20),
    required("sale_status", "string", width=20, values=labels.LINE_STATUSES),
    required("gross_amount", "decimal(14,2)"),
    required("discount_amount", "decimal(14,2)"),
    required("net_amount", "decimal(14,2)"),
    required("point_earned", "decimal(12,2)"),
    filing=StorageLayout(month_of="sold_at"),
)

SALE_ITEMS = Table(
    "sale_items",
    required("sale_item_id", "bigint"),
    required("sale_id", "bigint", parent="sales"),
    required("product_id", "bigint", parent="products"),
    required("quantity", "int"),
    required("unit_price", "decimal(12,2)"),
    required("line_discount", "decimal(12,2)"),
)

INVENTORY_SNAPSHOTS = Table(
    "inventory_snapshots",
    required("snapshot_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("product_id", "bigint", parent="products"),
    required("snapshot_date", "date"),
    required("on_hand_qty", "int"),
    required("safety_qty", "int"),
)

PROMOTIONS = Table(
    "promotions",
    required("promotion_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("dept_category", "string", width=30, values=labels.DEPARTMENT_CATEGORIES),
    required("promo_type", "string", width=20),
    required("start_date", "date"),
    required("end_date", "date"),
    required("budget", "decimal(14,2)"),
)

TABLES = (
    REGIONS,
    DISTRICTS,
    STORES,
    FLOORS,
    DEPARTMENTS,
    TENANTS,
    PRODUCTS,
    EMPLOYEES,
    MEMBERS,
    VISITS,
    SALES,
    SALE_ITEMS,
    INVENTORY_SNAPSHOTS,
    PROMOTIONS,
)
