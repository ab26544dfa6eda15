coalesce(contains(:value, 'is currently being processed'), false)
