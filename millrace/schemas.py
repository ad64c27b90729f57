"""Column names and Spark SQL types of the source files, in file order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# One record per loan and reporting month.
LOAN_PERFORMANCE: Schema = {
    "loan_id": "bigint",
    "monthly_reporting_period": "date",
    "servicer": "string",
    "interest_rate": "double",
    "current_actual_upb": "double",
    "loan_age": "double",
    "remaining_months_to_legal_maturity": "double",
    "adj_remaining_months_to_maturity": "double",
    "maturity_date": "date",
    "msa": "double",
    "current_loan_delinquency_status": "int",
    "mod_flag": "string",
    "zero_balance_code": "string",
    "zero_balance_effective_date": "date",
    "last_paid_installment_date": "date",
    "foreclosed_after": "date",
    "disposition_date": "date",
    "foreclosure_costs": "double",
    "prop_preservation_and_repair_costs": "double",
    "asset_recovery_costs": "double",
    "misc_holding_expenses": "double",
    "holding_taxes": "double",
    "net_sale_proceeds": "double",
    "credit_enhancement_proceeds": "double",
    "repurchase_make_whole_proceeds": "double",
    "other_foreclosure_proceeds": "double",
    "non_interest_bearing_upb": "double",
    "principal_forgiveness_upb": "double",
    "repurchase_make_whole_proceeds_flag": "string",
    "foreclosure_principal_write_off_amount": "double",
    "servicing_activity_indicator": "string",
}

# Loan terms at origination.
LOAN_ACQUISITION: Schema = {
    "loan_id": "bigint",
    "orig_channel": "string",
    "seller_name": "string",
    "orig_interest_rate": "double",
    "orig_upb": "bigint",
    "orig_loan_term": "bigint",
    "orig_date": "date",
    "first_pay_date": "date",
    "orig_ltv": "double",
    "orig_cltv": "double",
    "num_borrowers": "double",
    "dti": "double",
    "borrower_credit_score": "double",
    "first_home_buyer": "string",
    "loan_purpose": "string",
    "property_type": "string",
    "num_units": "bigint",
    "occupancy_status": "string",
    "property_state": "string",
    "zip": "bigint",
    "mortgage_insurance_percent": "double",
    "product_type": "string",
    "coborrow_credit_score": "double",
    "mortgage_insurance_type": "double",
    "relocation_mortgage_indicator": "string",
}

# Mapping from raw seller names to canonical names.
SELLER_NAMES: Schema = {"seller_name": "string", "new_name": "string"}

# One record per taxi trip; timestamps are wall-clock times without a time zone.
TRIP: Schema = {
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "surcharge": "double",
    "total_amount": "double",
}

# The ten trip columns that the fare models need, with numeric types narrowed to 32 bits.
CONFORMED_TRIP: Schema = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "float",
    "pickup_longitude": "float",
    "pickup_latitude": "float",
    "rate_code": "int",
    "dropoff_longitude": "float",
    "dropoff_latitude": "float",
    "fare_amount": "float",
}

# Alternative header names in the source files, mapped to canonical trip column names.
TRIP_ALIASES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code",
}
