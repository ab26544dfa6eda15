SELECT duplicate_count FROM {{quality_profile}}
