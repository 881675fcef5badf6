"""Quarter and month names used in crosstab headers."""

QUARTERS = {
    "Q1": ("Jan", "Feb", "Mar"),
    "Q2": ("Apr", "May", "Jun"),
    "Q3": ("Jul", "Aug", "Sep"),
    "Q4": ("Oct", "Nov", "Dec"),
}
MONTH_NUMBERS = {
    month: number
    for number, month in enumerate(
        (m for months in QUARTERS.values() for m in months), start=1
    )
}
