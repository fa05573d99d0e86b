"""Input tables for the built-in jobs, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "store_orders": """
        row_id BIGINT, order_id BIGINT, order_date TIMESTAMP_NTZ, ship_date TIMESTAMP_NTZ,
        ship_mode STRING, customer_id BIGINT, segment STRING, city STRING, postal_code INT,
        market STRING, product_id BIGINT, category STRING, sub_category STRING,
        product_name STRING, sales DOUBLE, quantity INT, discount DOUBLE, profit DOUBLE,
        shipping_cost DOUBLE, order_priority STRING""",
    "player_rows": """
        line_no BIGINT, player_id BIGINT, dob STRING, field_position STRING, salary STRING,
        clubname STRING""",
    "campaign_contacts": """
        contact_id BIGINT, age INT, job STRING, marital STRING, education STRING,
        in_default STRING, balance INT, housing STRING, loan STRING, contact STRING,
        contact_day INT, contact_month STRING, duration INT, campaign INT, pdays INT,
        previous INT, poutcome STRING, y STRING""",
    "passengers": """
        passenger_id BIGINT, survived INT, pclass INT, full_name STRING, sex STRING, age DOUBLE,
        sibsp INT, parch INT, ticket STRING, fare DOUBLE, cabin STRING, embarked STRING""",
    "census_lines": "line_no BIGINT, raw_line STRING",
    "sms_messages": "message_id BIGINT, msg_type STRING, msg_text STRING",
    "recode_rules": "rule_set STRING, old_text STRING, new_text STRING",
    "lp_models": """
        model_id BIGINT,
        vars ARRAY<STRUCT<var_name: STRING, profit: DOUBLE, int_max: INT>>,
        cons ARRAY<STRUCT<
            con_name: STRING, rhs: DOUBLE, terms: ARRAY<STRUCT<var_name: STRING, coef: DOUBLE>>
        >>""",
    "lp_proposals": """
        proposal_id BIGINT, model_id BIGINT, kind STRING,
        entries ARRAY<STRUCT<ref_name: STRING, amount: DOUBLE>>""",
    "transport_sites": """
        network_id BIGINT, site STRING, site_kind STRING, quantity BIGINT,
        lanes ARRAY<STRUCT<dst: STRING, unit_cost: BIGINT, planned: BIGINT>>""",
    "route_arcs": "graph_id BIGINT, src BIGINT, dst BIGINT, dist BIGINT, draft DOUBLE",
    "route_stops": "list_id BIGINT, graph_id BIGINT, list_kind STRING, stop_no INT, city BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
