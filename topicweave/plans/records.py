"""Topic definitions and message-to-record conversions for batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from topicweave.functions.draws import deterministic_randint
from topicweave.functions.text import decode_utf8, render_template
from topicweave.operators.ranges import MESSAGE_ID

# In the person and salary topics, the whole payload is a name.
PERSON_TOPIC = "test"
SALARY_TOPIC = "example"
NOTES_TOPIC = "notes"
AUDIT_TOPIC = "audit"
JOINED_TOPICS = (PERSON_TOPIC, SALARY_TOPIC)

# Fields missing from the messages: a constant person id, and the upper bound of each random field.
PERSON_ID = "id"
RANDOM_FIELD_BOUNDS = {
    PERSON_TOPIC: {"age": 50, "version_number": 100},
    SALARY_TOPIC: {"amount": 40},
}


def text_records(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the message id columns, `extra_columns` and the decoded `key_text` and `value_text`."""
    return messages.select(
        *MESSAGE_ID,
        *extra_columns,
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )


def format_message_line(template: str) -> Column:
    """Render a message as `line`. The template may use its decoded payload as `<value_text>`."""
    return render_template(template, value_text=decode_utf8("msg_value")).alias("line")


def with_name(messages: DataFrame) -> DataFrame:
    """Add a `name` column containing the payload decoded as UTF-8."""
    return messages.withColumn("name", decode_utf8("msg_value"))


def build_random_fields(topic: str) -> dict[str, Column]:
    """Return a topic's random fields, which are deterministic per topic, partition and offset."""
    return {
        field: deterministic_randint(field, max_value, MESSAGE_ID)
        for field, max_value in RANDOM_FIELD_BOUNDS[topic].items()
    }


def person_records(messages: DataFrame) -> DataFrame:
    """Add a person's `id`, `name_person`, `age` and `version_number` to each message."""
    base_fields = {"id": lit(PERSON_ID), "name_person": decode_utf8("msg_value")}
    return messages.withColumns(base_fields | build_random_fields(PERSON_TOPIC))


def salary_records(messages: DataFrame) -> DataFrame:
    """Add a salary's `name` and `amount` to each message."""
    return with_name(messages).withColumns(build_random_fields(SALARY_TOPIC))
