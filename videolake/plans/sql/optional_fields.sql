SELECT response_id, item_no, language, comments FROM {{flatten_videos}}
