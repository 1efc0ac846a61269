"""Business constants used by the default order validation rules."""

# Product categories accepted by the cleansing step.
CATEGORIES = ("Электроника", "Одежда", "Книги", "Бытовая техника", "Спорт")

# Order statuses accepted by the validity check.
ALLOWED_STATUSES = ("new", "processed", "shipped", "cancelled", "отменен")

# English and Russian cancellation statuses. Only the Russian status requires a zero order total.
CANCELLED_STATUSES = ("cancelled", "отменен")
ZERO_TOTAL_STATUS = "отменен"

# Inclusive range of valid years for an order date.
FIRST_YEAR = 2020
LAST_YEAR = 2025

# Maximum lengths, in code points, of a raw ingested value and a cleansed label.
RAW_TEXT_WIDTH = 100
LABEL_WIDTH = 50
