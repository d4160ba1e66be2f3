['location_mp', 'location_offset', 'length', 'maxval', 'begin_mp', 'begin_offset', 'end_mp', 'end_offset_feet',
 'event_offset', 'passenger_mph_q', 'cant_left', 'cant_right', 'latitude', 'longitude']
