"""Text templates for formatting records and messages with `render_template`."""

# Downstream consumers parse these lines, so the formats must be preserved exactly.
PERSON_TEXT = "HELLO : <name_person>"
OWNER_TEXT = "Person{name='<owner_name>', age=<age>, version=<order_version>, orderId='<order_id>'}"
VEHICLE_TEXT = "Vehicle{vehicleName='<vehicle_name>', carVersion=<car_version>, orderId='<order_id>'}"
REPORT_HEADER = "*************OrderID : <order_id> Version : <order_version>"
REPORT_ENTRY = "<header_text> \n Person : <owner_text>\nvehicle : <vehicle_text>"
PERSON_LOG_LINE = (
    "Person table -- name : <name_person> age : <age> versionNumber : <version_number>"
)
SALARY_LOG_LINE = "Salary table -- name : <name> amount : <amount>"
TAIL_LINE = "topic : <topic> value : <value_text>"
TAGGED_LINE = "<topic>--<value_text>"
REPLAY_LINE = "FINAL RESULT:: <topic> :: <value_text>"
RANGE_LINE = "<topic> <partition_id> <from_offset> <until_offset>"
