"""Suffixes under which domains are registered, in the form of the public suffix list.

A rule is a suffix (``com.mx``), a suffix with any label before it (``*.ck``) or
an exception from such a rule (``!www.ck``). A host that no rule fits has its
last label as its suffix.
"""

from __future__ import annotations

_BY_COUNTRY = """
ae ac co gov mil net org sch|al com edu gov mil net org|ao co ed gv it og pb|ar com coop edu gob gov int mil net org tur
at ac co gv or|au asn com edu gov id net org|az biz com edu gov info int mil name net org pp pro|ba com edu gov mil net org
bh com edu gov net org|bo com edu gob int mil net org tv web|bw co org|by com gov mil of|bz com edu gov net org
br adm adv agr am arq art ato b bio blog bmd cim cng cnt com coop ecn eco edu emp eng esp etc eti far flog fm fnd fot fst g12 ggf gov imb ind inf jor jus leg lel mat med mil mus net not ntr odo org ppg pro psc psi qsl radio rec slg srv taxi teo tmp trd tur tv vet vlog wiki zlg
cl co gob gov mil|cn ac ah bj com cq edu fj gd gov gs gx gz ha hb he hi hk hl hn jl js jx ln mil mo net nm nx org qh sc sd sh sn sx tj tw xj xz yn zj
co com edu gov mil net nom org|cr ac co ed fi go or sa|cu com edu gov inf net org|cy ac biz com ekloges gov ltd net org press pro tm
do art com edu gob gov mil net org sld web|dz art asso com edu gov net org pol|ec com edu fin gob gov info k12 med mil net org pro
eg com edu eng gov mil name net org sci|es com edu gob nom org|et biz com edu gov info name net org|fj ac biz com gov info mil name net org pro
fr asso com gouv nom prd tm|ge com edu gov mil net org pvt|gh com edu gov mil org|gr com edu gov net org|gt com edu gob ind mil net org
hk com edu gov idv net org|hn com edu gob mil net org|hr com from iz name|hu co info org priv sport tm
id ac biz co desa go mil my net or ponpes sch web|il ac co gov idf k12 muni net org|in ac co edu firm gen gov ind mil net nic org res
iq com edu gov mil net org|ir ac co gov id net org sch|it edu gov|jo com edu gov mil name net org sch|jp ac ad co ed go gr lg ne or
ke ac co go info me mobi ne or sc|kg com edu gov mil net org|kr ac busan co daegu daejeon es go gwangju gyeonggi hs incheon jeju kg mil ms ne or pe re sc seoul ulsan
kw com edu emb gov ind net org|kz com edu gov mil net org|lb com edu gov net org|lk ac assn com edu gov grp hotel int ltd net ngo org sch soc web
lv asn com conf edu gov id mil net org|ly com edu gov id med net org plc sch|ma ac co gov net org press|mk com edu gov inf name net org
mo com edu gov net org|mt com edu net org|mu ac co com gov net or org|mx com edu gob net org|my biz com edu gov mil name net org
mz ac adv co edu gov mil net org|na co com gov org|ng com edu gov i mil mobi name net org sch|ni ac biz co com edu gob in info int mil net nom org web
nz ac co cri geek gen govt health iwi kiwi maori mil net org parliament school|om co com edu gov med museum net org pro
pa abo ac com edu gob ing med net nom org sld|pe com edu gob mil net nom org|ph com edu gov i mil net ngo org|pk biz com edu fam gov info net org web
pl agro aid atm auto biz com edu gmina gov gsm info mail media mil net nom org pc powiat priv rel shop sklep sos szkola tm tourism travel
pr ac biz com edu gov info isla name net org pro|ps com edu gov net org plo sec|pt com edu gov int net nome org publ|py com coop edu gov mil net org
qa com edu gov mil name net org sch|ro arts com firm info nom nt org rec store tm www|rs ac co edu gov in org|rw ac co coop gov mil net org
sa com edu gov med net org pub sch|sg com edu gov net org per|sn art com edu gouv org perso univ|sv com edu gob org red|sy com edu gov mil net org
th ac co go in mi net or|tn com ens fin gov ind info intl mincom nat net org perso tourism
tr av bbs bel biz com dr edu gen gov info k12 kep mil name net org pol tel tsk tv web|tt biz co com edu gov info mil name net org pro
tw club com ebiz edu game gov idv mil net org|tz ac co go hotel info me mil mobi ne or sc tv
ua com edu gov in net org cherkassy chernigov crimea dnepr donetsk dp kharkov kherson kiev kyiv lviv odessa poltava sumy vinnica zp
ug ac co com go ne or org sc|uk ac co gov ltd me net nhs org plc police|uy com edu gub mil net org|uz co com net org
ve arts bib co com e12 edu firm gob gov info int mil net nom org rar rec store tec web|vn ac biz com edu gov health info int io name net org pro
ye com edu gov mil net org|za ac agric alt co edu gov grondar law mil net ngo nic nis nom org school tm web|zm ac biz co com edu gov info mil net org sch|zw ac co gov mil org
"""

SUFFIXES = (
    *(f"{label}.{country}" for line in _BY_COUNTRY.replace("|", "\n").split("\n") if line for country, *labels in [line.split()] for label in labels),
    *(f"*.{tail}" for tail in ("bd", "ck", "er", "fk", "jm", "kh", "mm", "np", "pg", "sch.uk")),
    "!www.ck",
)
