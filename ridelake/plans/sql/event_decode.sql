SELECT partition_no, msg_offset, {{ride_fields}} FROM {{topic}}
