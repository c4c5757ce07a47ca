"""Column layouts for the retailer's six types of source CSV file."""

from typing import NamedTuple


class CsvColumn(NamedTuple):
    """A CSV column's header name and data type. Columns marked ``needed`` are required in every file."""

    header: str
    data_type: str = "string"
    needed: bool = True
    stored_as: str | None = None

    @property
    def name(self) -> str:
        """The column's name in the stored tables."""
        return self.stored_as or self.header.lower().replace(" ", "_")


LAYOUTS = {
    "customers": (
        CsvColumn("Customer ID", "bigint"),
        CsvColumn("Gender"),
        CsvColumn("Date Of Birth", "date"),
        CsvColumn("City"),
        CsvColumn("Country"),
    ),
    "products": (
        CsvColumn("Product ID", "bigint"),
        CsvColumn("Category"),
        CsvColumn("Sub Category"),
        CsvColumn("Description EN"),
        CsvColumn("Description DE", needed=False),
        CsvColumn("Description ES", needed=False),
        CsvColumn("Description ZH", needed=False),
        CsvColumn("Color"),
        CsvColumn("Sizes"),
        CsvColumn("Production Cost", "decimal(18,2)"),
    ),
    "transactions": (
        CsvColumn("Line ID", "bigint", needed=False),
        CsvColumn("Invoice ID"),
        CsvColumn("Customer ID", "bigint"),
        CsvColumn("Product ID", "bigint"),
        CsvColumn("Date", "timestamp_ntz", stored_as="ts"),
        CsvColumn("Size"),
        CsvColumn("Quantity", "bigint"),
        CsvColumn("Unit Price", "decimal(18,2)"),
        CsvColumn("Line Total", "decimal(18,2)"),
        CsvColumn("Store ID", "bigint", needed=False),
        CsvColumn("Employee ID", "bigint", needed=False),
        CsvColumn("Loaded On", "date", needed=False),
    ),
    "stores": (
        CsvColumn("Store ID", "bigint", needed=False),
        CsvColumn("Store Name", needed=False),
        CsvColumn("City", needed=False),
        CsvColumn("Country", needed=False),
    ),
    "discounts": (
        CsvColumn("Discount ID", "bigint", needed=False),
        CsvColumn("Start Date", "date", needed=False),
        CsvColumn("End Date", "date", needed=False),
        CsvColumn("Category", needed=False),
        CsvColumn("Discount", "decimal(4,2)", needed=False),
    ),
    "employees": (
        CsvColumn("Employee ID", "bigint", needed=False),
        CsvColumn("Store ID", "bigint", needed=False),
        CsvColumn("Job Title", needed=False),
    ),
}
