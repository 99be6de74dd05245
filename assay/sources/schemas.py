"""Declared schemas (DDL text) of the county property, sales, assessment and mall tables.

Kept as text so that importing this module needs no Spark session; readers
accept DDL schemas directly.
"""

from __future__ import annotations

# Raw parcel extract, one row per parcel, in stored column order.
PARCELS = (
    "id BIGINT, parcelid BIGINT, airconditioningtypeid BIGINT, architecturalstyletypeid BIGINT, "
    "basementsqft DOUBLE, bathroomcnt DOUBLE, bedroomcnt DOUBLE, buildingclasstypeid BIGINT, "
    "buildingqualitytypeid BIGINT, calculatedbathnbr DOUBLE, decktypeid BIGINT, "
    "finishedfloor1squarefeet DOUBLE, calculatedfinishedsquarefeet DOUBLE, finishedsquarefeet12 DOUBLE, "
    "finishedsquarefeet13 DOUBLE, fips DOUBLE, fireplacecnt DOUBLE, fullbathcnt DOUBLE, "
    "garagecarcnt DOUBLE, garagetotalsqft DOUBLE, hashottuborspa DOUBLE, heatingorsystemtypeid BIGINT, "
    "latitude DOUBLE, longitude DOUBLE, lotsizesquarefeet DOUBLE, poolcnt DOUBLE, poolsizesum DOUBLE, "
    "pooltypeid10 DOUBLE, pooltypeid2 DOUBLE, pooltypeid7 DOUBLE, propertycountylandusecode STRING, "
    "propertylandusetypeid BIGINT, propertyzoningdesc STRING, rawcensustractandblock DOUBLE, "
    "regionidcity DOUBLE, regionidcounty DOUBLE, regionidneighborhood DOUBLE, regionidzip DOUBLE, "
    "roomcnt DOUBLE, storytypeid BIGINT, threequarterbathnbr DOUBLE, typeconstructiontypeid BIGINT, "
    "unitcnt DOUBLE, yardbuildingsqft17 DOUBLE, yearbuilt DOUBLE, numberofstories DOUBLE, "
    "fireplaceflag STRING, structuretaxvaluedollarcnt DOUBLE, taxvaluedollarcnt DOUBLE, "
    "assessmentyear DOUBLE, landtaxvaluedollarcnt DOUBLE, taxamount DOUBLE, taxdelinquencyflag STRING, "
    "taxdelinquencyyear DOUBLE, censustractandblock DOUBLE"
)

# One row per recorded sale; logerror is log(estimate) - log(sale price).
VALUATIONS = "parcelid BIGINT, logerror DOUBLE, transactiondate DATE"

# Tax-value modelling rows.
ASSESSMENTS = (
    "parcelid BIGINT, fips BIGINT, tax_value DOUBLE, bedrooms DOUBLE, baths DOUBLE, bath_adv DOUBLE, "
    "sq_feet DOUBLE, squared_sq_feet DOUBLE, lot_size DOUBLE, year_built DOUBLE"
)

MALL_CUSTOMERS = (
    "customer_id BIGINT, gender STRING, age BIGINT, annual_income BIGINT, spending_score BIGINT"
)

# The seven code tables, by the stem of their names: table <stem>type holds
# <stem>typeid and <stem>desc, and parcels carries <stem>typeid.
CODE_TABLE_STEMS = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
)


def code_table_schema(stem: str) -> str:
    return f"{stem}typeid BIGINT, {stem}desc STRING"


def schema_of(name: str) -> str:
    """Declared schema of a table by its name."""
    fixed = {
        "parcels": PARCELS,
        "surveyed_parcels": PARCELS,
        "valuations": VALUATIONS,
        "assessments": ASSESSMENTS,
        "mall_customers": MALL_CUSTOMERS,
    }
    if name in fixed:
        return fixed[name]
    for stem in CODE_TABLE_STEMS:
        if name == f"{stem}type":
            return code_table_schema(stem)
    raise KeyError(f"no declared schema for table {name!r}")
