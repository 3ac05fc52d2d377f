"""Display labels for the report and the two catalogue views.

Staff read these outputs with Russian column captions; ``label_columns``
projects a result to its captions, in the caption order.  A Parquet round
trip keeps the labels.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Captions of the 30-day client report, in column order.
CLIENT_REPORT_LABELS = {
    "client_code": "Код клиента",
    "client_name": "Название клиента",
    "order_count": "Количество заказов в текущем месяце",
    "total_cost": "Сумма за месяц",
}

# Captions of the client price view, in column order.
CLIENT_PRICE_LABELS = {
    "client_code": "Код клиента",
    "service_code": "Код услуги",
    "service_name": "Наименование",
    "due_date": "Срок выполнения",
    "result_type": "Тип результата",
    "container": "Контейнер",
    "cost": "Цена",
}

# Captions of the set references view, in column order.
SET_REFERENCES_LABELS = {
    "set_key": "Ключ набора",
    "set_name": "Наименование",
    "test_key": "Ключ теста",
    "sex": "Пол",
    "age_from": "Возраст с",
    "age_to": "Возраст по",
    "value_from": "Норма нижняя",
    "value_to": "Норма верхняя",
    "text_referens": "Текстовые референсы",
}


def label_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Project ``df`` to the labelled columns, renamed to their captions, in the labels' order."""
    return df.select(*[F.col(name).alias(caption) for name, caption in labels.items()])
