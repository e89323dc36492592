"""Request URLs for series and object keys for the stored responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column

# Source API query parameters for a request's start and end dates.
FROM_PARAMETER = "dataInicial"
TO_PARAMETER = "dataFinal"


def request_url(
    source_url: ColumnOrName, date_from: ColumnOrName, date_to: ColumnOrName
) -> Column:
    """Append the date strings to `source_url` as query parameters; null if the URL is null."""
    return F.concat(
        source_url,
        F.when(as_column(source_url).contains("?"), "&").otherwise("?"),
        F.lit(f"{FROM_PARAMETER}="),
        F.url_encode(date_from),
        F.lit(f"&{TO_PARAMETER}="),
        F.url_encode(date_to),
    )


def object_key(series_code: ColumnOrName, day: ColumnOrName) -> Column:
    """Build the object key for a series' snapshot on `day`."""
    return F.format_string(
        "bronze/%1$s/%1$s_%2$s.json", series_code, as_column(day).cast("string")
    )
