"""Column functions for cleaning data. Job document expressions can call those in ``FUNCTION_REGISTRY`` by name."""

from jobloom.functions import json_values, text, time, web, xml_values

FUNCTION_REGISTRY = {
    function.__name__: function
    for function in (
        text.parse_money,
        text.parse_whole_number,
        text.parse_iso_date,
        text.parse_key_values,
        text.squeeze_white_space,
        time.epoch_day,
        time.utc_date,
        time.to_local_time,
        json_values.parse_strict_json,
        json_values.is_json_object,
        json_values.json_object,
        json_values.json_list,
        json_values.json_string,
        json_values.json_integer,
        json_values.json_boolean,
        web.split_url,
        web.query_parameter,
        xml_values.xml_outline,
    )
}
