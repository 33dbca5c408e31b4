"""Business rules for vehicle age, Certificates of Entitlement (COE), rebates and road tax."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.numeric import Bracket, at_least, at_most, piecewise_linear
from forecourt.functions.sql import ColumnOrName, as_column

COE_TERM_MONTHS = 120

# Refundable fraction of the Additional Registration Fee (ARF), keyed by exclusive vehicle age limit in years.
REBATE_RATES = {5: 0.75, 6: 0.70, 7: 0.65, 8: 0.60, 9: 0.55, 10: 0.50}
REBATE_CAP = 60_000
REBATE_CAP_START_DATE = date(2023, 2, 22)

# Road tax brackets by motor power (kW) and engine capacity (cc), and the multiplier applied to both.
POWER_BRACKETS = (
    Bracket(7.5, 200, 0),
    Bracket(30, 200, 2),
    Bracket(230, 250, 3.75),
    Bracket(math.inf, 1525, 10),
)
CAPACITY_BRACKETS = (
    Bracket(600, 200, 0),
    Bracket(1000, 200, 0.125),
    Bracket(1600, 250, 0.375),
    Bracket(3000, 475, 0.75),
    Bracket(math.inf, 1525, 1),
)
TARIFF_FACTOR = 0.782

OFF_PEAK_DISCOUNT = 500
OFF_PEAK_LIMIT = 70


def infer_manufacture_year(
    reg_date: ColumnOrName, prior_year_month: int = 12
) -> Column:
    """Infer the manufacture year as the registration year, minus one if registered in ``prior_year_month``."""
    return F.year(reg_date) - (F.month(reg_date) == prior_year_month).cast("int")


def coe_months_used(reg_year: ColumnOrName, as_of: date) -> Column:
    """Return the months used of the initial or renewed COE, counting whole years, or 0 once both have expired."""
    age_months = 12 * (as_of.year - as_column(reg_year))
    return (
        F.when(age_months < COE_TERM_MONTHS, age_months)
        .when(age_months > 2 * COE_TERM_MONTHS, 0)
        .otherwise(age_months - COE_TERM_MONTHS)
    )


def coe_months_left(months_registered: ColumnOrName) -> Column:
    """Return the months remaining on the initial COE, clamped between 0 and the full term."""
    remaining = COE_TERM_MONTHS - as_column(months_registered)
    return (
        F.when(remaining < 0, 0)
        .when(remaining > COE_TERM_MONTHS, COE_TERM_MONTHS)
        .otherwise(remaining)
    )


def arf_rebate(
    arf: ColumnOrName, months_left: ColumnOrName, reg_date: ColumnOrName
) -> Column:
    """Compute the ARF amount refunded on deregistration."""
    age_years = (COE_TERM_MONTHS - as_column(months_left)) / 12
    rates = [
        F.when(age_years < age_limit, rate) for age_limit, rate in REBATE_RATES.items()
    ]
    rebate = as_column(arf) * F.coalesce(*rates, F.when(F.isnotnull(age_years), 0.0))
    cap_applies = as_column(reg_date) >= F.lit(REBATE_CAP_START_DATE)
    return F.when(cap_applies, at_most(rebate, REBATE_CAP)).when(~cap_applies, rebate)


def deregistration_value(
    rebate: ColumnOrName, coe_price: ColumnOrName, months_left: ColumnOrName
) -> Column:
    """Return the ARF rebate plus the prorated value of the remaining COE term."""
    return (
        as_column(rebate)
        + as_column(coe_price) * as_column(months_left) / COE_TERM_MONTHS
    )


def power_tariff(power: ColumnOrName) -> Column:
    return TARIFF_FACTOR * piecewise_linear(power, POWER_BRACKETS)


def capacity_tariff(capacity: ColumnOrName) -> Column:
    return TARIFF_FACTOR * piecewise_linear(capacity, CAPACITY_BRACKETS)


def base_road_tax(
    fuel_type: ColumnOrName,
    power_tax: ColumnOrName,
    capacity_tax: ColumnOrName,
    capacity: ColumnOrName,
    reg_year: ColumnOrName,
) -> Column:
    """Compute road tax from the power and capacity tariffs, before any off-peak discount."""
    fuel_type = as_column(fuel_type)
    year = as_column(reg_year)
    electric_surcharge = (
        F.when(year >= 2023, 700).when(year == 2022, 400).when(year < 2022, 200)
    )
    return (
        F.when(fuel_type == "electric", as_column(power_tax) + electric_surcharge)
        .when(
            fuel_type == "petrol-electric", at_least(power_tax, as_column(capacity_tax))
        )
        .when(fuel_type == "diesel", at_most(0.625 * as_column(capacity) - 100, 525))
        .otherwise(as_column(capacity_tax))
    )


def off_peak_tax(
    base_tax: ColumnOrName, scheme: ColumnOrName, limit_is_floor: bool = False
) -> Column:
    """Apply any off-peak discount. ``OFF_PEAK_LIMIT`` caps the discounted tax, or floors it if ``limit_is_floor``."""
    base_tax = as_column(base_tax)
    clamp = at_least if limit_is_floor else at_most
    is_off_peak = F.contains(F.lower(scheme), F.lit("opc"))
    return F.when(
        is_off_peak, clamp(base_tax - OFF_PEAK_DISCOUNT, OFF_PEAK_LIMIT)
    ).otherwise(base_tax)
