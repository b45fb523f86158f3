"""Schema definitions for the five datasets: columns, types and keys."""

from collections.abc import Mapping

CUSTOMERS = "customers"
MERCHANTS = "merchants"
CAMPAIGNS = "campaigns"
TRANSACTIONS = "transactions"
INTERACTIONS = "campaign_interactions"

# Business columns and source data types of each dataset. The first column is the primary key.
COLUMNS = {
    CUSTOMERS: {
        "customer_id": "string",
        "age": "int",
        "gender": "string",
        "city": "string",
        "state": "string",
        "income_band": "string",
        "employment_type": "string",
        "account_type": "string",
        "customer_since": "string",
        "credit_score_band": "string",
        "preferred_channel": "string",
    },
    MERCHANTS: {
        "merchant_id": "string",
        "merchant_name": "string",
        "category": "string",
        "city": "string",
        "state": "string",
        "merchant_size": "string",
        "onboard_date": "string",
    },
    CAMPAIGNS: {
        "campaign_id": "string",
        "campaign_name": "string",
        "campaign_category": "string",
        "merchant_id": "string",
        "start_date": "string",
        "end_date": "string",
        "target_segment": "string",
        "discount_type": "string",
        "discount_value": "double",
        "campaign_budget": "double",
        "channel": "string",
    },
    TRANSACTIONS: {
        "transaction_id": "string",
        "customer_id": "string",
        "merchant_id": "string",
        "campaign_id": "string",
        "transaction_date": "string",
        "transaction_amount": "double",
        "payment_channel": "string",
        "city": "string",
        "is_campaign_transaction": "int",
        "discount_amount": "double",
    },
    INTERACTIONS: {
        "interaction_id": "string",
        "customer_id": "string",
        "campaign_id": "string",
        "interaction_date": "string",
        "channel": "string",
        "impression": "int",
        "click": "int",
        "engaged": "int",
        "redeemed": "int",
    },
}

# Ingestion metadata columns: each record's source sequence number and load date.
ARRIVAL_COLUMNS = {
    CUSTOMERS: {"row_seq": "bigint"},
    TRANSACTIONS: {"row_seq": "bigint", "load_date": "date"},
    INTERACTIONS: {"row_seq": "bigint", "load_date": "date"},
}

DATASETS = tuple(COLUMNS)
PRIMARY_KEYS = {dataset: next(iter(columns)) for dataset, columns in COLUMNS.items()}

REQUIRED_COLUMNS = {
    TRANSACTIONS: (
        "customer_id",
        "merchant_id",
        "transaction_date",
        "transaction_amount",
    ),
    INTERACTIONS: ("customer_id", "campaign_id"),
}

# Parent datasets of each dataset. A foreign key column has the same name as its parent's primary key.
REFERENCES = {
    CAMPAIGNS: (MERCHANTS,),
    TRANSACTIONS: (CUSTOMERS, MERCHANTS, CAMPAIGNS),
    INTERACTIONS: (CUSTOMERS, CAMPAIGNS),
}

# Auxiliary input tables used by individual jobs.
SIDE_TABLES = {
    "csv_lines": "file_name string, line_no bigint, dataset string, line_text string",
    "defect_log": "dataset string, defect_type string, record_key string, detail string",
    "customer_labels": "customer_id string, persona string",
    "campaign_labels": "campaign_id string, latent_quality string",
    "trial_assignments": "assignment_id bigint, customer_id string, campaign_id string, start_date date, arm string",
    "trial_purchases": (
        "purchase_id bigint, customer_id string, purchase_date date, amount double, discount_amount double"
    ),
}


def raw_columns(dataset: str) -> Mapping[str, str]:
    """Return the column names and types of a raw table, including ingestion metadata."""
    return COLUMNS[dataset] | ARRIVAL_COLUMNS.get(dataset, {})


def raw_schema(dataset: str) -> str:
    """Return the schema of a raw table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in raw_columns(dataset).items()
    )
