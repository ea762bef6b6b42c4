"""Column expressions used across the jobs; all run inside Spark's codegen."""

from pawspark.functions.labels import (
    AGE_UNKNOWN_DETAIL, age_label, breed_label, gender_label, image_or_default,
    message_preview, next_actions, pet_status_label, pet_tags, request_date,
    request_status_label, size_label, species_icon, species_label, status_banner,
    yes_no)
from pawspark.functions.text import (
    age_invalid, checkbox, email_key, nz, over_limit, parse_age, phone_key, rtrim_len)
from pawspark.functions.uploads import (
    extension, stored_name, type_allowed, upload_verdict)

__all__ = [
    "AGE_UNKNOWN_DETAIL", "age_invalid", "age_label", "breed_label", "checkbox",
    "email_key", "extension", "gender_label", "image_or_default", "message_preview",
    "next_actions", "nz", "over_limit", "parse_age", "pet_status_label", "pet_tags",
    "phone_key", "request_date", "request_status_label", "rtrim_len", "size_label",
    "species_icon", "species_label", "status_banner", "stored_name", "type_allowed",
    "upload_verdict", "yes_no",
]
