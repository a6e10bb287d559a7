SELECT * FROM $land_item_stream JOIN $message_objects USING (msg_offset)
