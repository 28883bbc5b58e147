"""Source object definitions for the bulk-export service and the paginated CRM service."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from weirhouse.model.datasets import TENANT, Columns, Table, string_columns

BULK = "salesforce"
CRM = "hubspot"
CHAT = "slack"


class FieldType(Enum):
    """Supported source field types, mapped to their Spark SQL types."""

    STRING = "string"
    FLOAT = "double"
    INT = "int"
    BOOL = "boolean"
    DATETIME = "timestamp"

    @property
    def label(self) -> str:
        return self.name.lower()


STRING, FLOAT, INT, BOOL, DATETIME = FieldType

Fields = Mapping[str, FieldType]

RECORD_KEY = (TENANT, "id")

# Record lineage columns, in order of version precedence. ``ranks_as`` defaults to the record's
# page ID, so a later page takes precedence regardless of which job loads it or when. Only a sync
# configured to replace loaded data raises that rank. Records restored from old files have no
# rank and never supersede other records.
RECORD_LINEAGE = {
    "ranks_as": "bigint",
    "load_no": "bigint",
    "page_id": "bigint",
    "modified_at": "timestamp",
    "path": "string",
    "position": "int",
}


def sql_columns(fields: Fields) -> Columns:
    return {name: field_type.value for name, field_type in fields.items()}


@dataclass(frozen=True, eq=False)
class SourceObject:
    """A record type in a source service. ``fields`` follow the ID and tenant columns."""

    service: str
    name: str
    fields: Fields
    incremental: bool = False

    @cached_property
    def table(self) -> Table:
        return Table(
            name=f"bronze_{self.service}_{self.name.lower()}",
            columns={**string_columns("id", TENANT), **sql_columns(self.fields)},
            key=RECORD_KEY,
            version=tuple(RECORD_LINEAGE),
            partition_by=(TENANT,),
            lineage=RECORD_LINEAGE,
        )


def _bulk_object(name: str, /, **fields: FieldType) -> SourceObject:
    return SourceObject(BULK, name, fields)


def _crm_object(
    name: str, /, incremental: bool = True, **fields: FieldType
) -> SourceObject:
    return SourceObject(CRM, name, {**fields, "updated_at": DATETIME}, incremental)


ACCOUNTS = _bulk_object(
    "Accounts",
    name=STRING,
    industry=STRING,
    annual_revenue=FLOAT,
    billing_city=STRING,
    billing_country=STRING,
    created_date=DATETIME,
)
BULK_CONTACTS = _bulk_object(
    "Contacts",
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    account_id=STRING,
    created_date=DATETIME,
)
OPPORTUNITIES = _bulk_object(
    "Opportunities",
    name=STRING,
    stage_name=STRING,
    amount=FLOAT,
    probability=FLOAT,
    account_id=STRING,
    close_date=DATETIME,
)
LEADS = _bulk_object(
    "Leads",
    first_name=STRING,
    last_name=STRING,
    company=STRING,
    status=STRING,
    email=STRING,
    lead_source=STRING,
)
TASKS = _bulk_object(
    "Tasks",
    subject=STRING,
    status=STRING,
    priority=STRING,
    who_id=STRING,
    activity_date=DATETIME,
)
CASES = _bulk_object(
    "Cases",
    case_number=STRING,
    subject=STRING,
    status=STRING,
    priority=STRING,
    origin=STRING,
    account_id=STRING,
)
PRODUCTS = _bulk_object(
    "Products", name=STRING, product_code=STRING, family=STRING, is_active=BOOL
)
PRICEBOOK_ENTRIES = _bulk_object(
    "PricebookEntries",
    product_id=STRING,
    pricebook_id=STRING,
    unit_price=FLOAT,
    is_active=BOOL,
)
CONTRACTS = _bulk_object(
    "Contracts",
    account_id=STRING,
    status=STRING,
    contract_term_months=INT,
    start_date=DATETIME,
)
ASSETS = _bulk_object(
    "Assets",
    name=STRING,
    account_id=STRING,
    serial_number=STRING,
    status=STRING,
    install_date=DATETIME,
)

CRM_CONTACTS = _crm_object(
    "Contacts",
    email=STRING,
    first_name=STRING,
    last_name=STRING,
    lifecycle_stage=STRING,
)
COMPANIES = _crm_object(
    "Companies", name=STRING, domain=STRING, industry=STRING, employee_count=INT
)
DEALS = _crm_object(
    "Deals",
    deal_name=STRING,
    stage=STRING,
    amount=FLOAT,
    pipeline=STRING,
    company_id=STRING,
)
TICKETS = _crm_object(
    "Tickets", subject=STRING, status=STRING, priority=STRING, pipeline=STRING
)
LINE_ITEMS = _crm_object(
    "LineItems",
    deal_id=STRING,
    product_id=STRING,
    name=STRING,
    quantity=INT,
    unit_price=FLOAT,
    amount=FLOAT,
)
ENGAGEMENTS = _crm_object(
    "Engagements", type=STRING, contact_id=STRING, deal_id=STRING, body=STRING
)
# The CRM cannot filter these two objects by modification time, so they always need a full load.
PIPELINES = _crm_object(
    "Pipelines", incremental=False, label=STRING, display_order=INT, active=BOOL
)
OWNERS = _crm_object(
    "Owners",
    incremental=False,
    email=STRING,
    first_name=STRING,
    last_name=STRING,
    team_id=STRING,
)

BULK_OBJECTS = (
    ACCOUNTS,
    BULK_CONTACTS,
    OPPORTUNITIES,
    LEADS,
    TASKS,
    CASES,
    PRODUCTS,
    PRICEBOOK_ENTRIES,
    CONTRACTS,
    ASSETS,
)
CRM_OBJECTS = (
    CRM_CONTACTS,
    COMPANIES,
    DEALS,
    TICKETS,
    LINE_ITEMS,
    ENGAGEMENTS,
    PIPELINES,
    OWNERS,
)
INCREMENTAL_OBJECTS = tuple(obj for obj in CRM_OBJECTS if obj.incremental)
OBJECTS = {BULK: BULK_OBJECTS, CRM: CRM_OBJECTS}

# Closed deal stages.
WON, LOST = "closedwon", "closedlost"


def get_objects_by_name(
    service: str, names: Iterable[str] | None = None
) -> tuple[SourceObject, ...]:
    """Return the service's objects by exact name (default: all), rejecting unknown names."""
    by_name = {obj.name: obj for obj in OBJECTS[service]}
    requested = list(by_name if names is None else dict.fromkeys(names))
    unknown = [name for name in requested if name not in by_name]
    if unknown or not requested:
        raise ValueError(
            f"unknown {service} objects {unknown}; choose from {list(by_name)}"
        )
    return tuple(by_name[name] for name in requested)


def get_object_names(objects: Iterable[SourceObject]) -> list[str]:
    return [obj.name for obj in objects]


def get_common_service(objects: Iterable[SourceObject]) -> str:
    """Return the service shared by all objects, raising ValueError unless there is exactly one."""
    services = {obj.service for obj in objects}
    if len(services) != 1:
        raise ValueError(f"expected objects of one service, got {sorted(services)}")
    return services.pop()


def merge_fields(objects: Iterable[SourceObject]) -> Fields:
    """Merge the objects' fields in declaration order, with ``updated_at`` last."""
    fields = {
        name: field_type for obj in objects for name, field_type in obj.fields.items()
    }
    return dict(sorted(fields.items(), key=lambda field: field[0] == "updated_at"))
